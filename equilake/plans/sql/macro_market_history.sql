-- Weekly market prices beside the newest macro value published before each week's end.
WITH panel AS (SELECT * FROM {market_price_panel}),
ends AS (SELECT DISTINCT bar_start, CAST(bar_start + INTERVAL 7 DAY AS DATE) AS day FROM panel),
c AS (SELECT series_id, name FROM series_catalogue WHERE is_default AND source = 'macro'),
o AS (
  SELECT payload_id, series_id, fetched_at, unnest(json_extract(body, '$.observations[*]')) AS ob FROM macro_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.observations') = 'ARRAY'
    AND series_id IN (SELECT series_id FROM c)),
obs AS (
  SELECT payload_id, series_id, fetched_at, try_strptime(json_extract_string(ob, '$.date'), '%Y-%m-%d')::DATE AS date,
    CASE WHEN regexp_full_match(json_extract_string(ob, '$.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(json_extract_string(ob, '$.value') AS DOUBLE) END AS value
  FROM o),
known AS (
  SELECT bar_start, series_id, date, arg_max_null(value, (fetched_at, payload_id)) AS value
  FROM ends JOIN obs ON timezone('UTC', obs.fetched_at) < ends.day AND obs.date < ends.day GROUP BY ALL),
newest AS (SELECT bar_start, series_id, max(date) AS date, arg_max(value, date) AS value FROM known WHERE value IS NOT NULL GROUP BY ALL)
SELECT bar_start, 'market' AS source, symbol AS series_id, name, ohlc4 AS value,
  CASE WHEN ohlc4 IS NOT NULL THEN bar_start END AS value_date FROM panel
UNION ALL
SELECT ends.bar_start, 'macro', c.series_id, c.name, newest.value, newest.date
FROM ends CROSS JOIN c LEFT JOIN newest ON newest.bar_start = ends.bar_start AND newest.series_id = c.series_id
