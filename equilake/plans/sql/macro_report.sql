-- Default macro series: non-null observations of the two years up to the latest fetch date, as dated lists.
WITH p AS (
  SELECT payload_id, series_id, fetched_at, body FROM macro_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.observations') = 'ARRAY'),
o AS (
  SELECT payload_id, series_id, fetched_at, unnest(json_extract(body, '$.observations[*]')) AS ob FROM p),
obs AS (
  SELECT payload_id, series_id, fetched_at,
    try_strptime(json_extract_string(ob, '$.date'), '%Y-%m-%d')::DATE AS date,
    CASE WHEN regexp_full_match(json_extract_string(ob, '$.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(json_extract_string(ob, '$.value') AS DOUBLE) END AS value
  FROM o),
lo AS (
  SELECT series_id, date, arg_max_null(value, (fetched_at, payload_id)) AS value
  FROM obs WHERE date IS NOT NULL GROUP BY series_id, date),
a AS (SELECT CAST(timezone('UTC', max(fetched_at)) AS DATE) AS as_of FROM macro_payloads),
sel AS (SELECT series_id, name FROM series_catalogue WHERE is_default AND source = 'macro'),
k AS (SELECT lo.series_id, lo.date, lo.value FROM lo, a
      WHERE lo.series_id IN (SELECT series_id FROM sel)
        AND lo.date BETWEEN CAST(a.as_of - INTERVAL 730 DAY AS DATE) AND a.as_of AND lo.value IS NOT NULL),
l AS (SELECT series_id, list({'date': date, 'value': value} ORDER BY date) AS observations FROM k GROUP BY series_id)
SELECT sel.name, sel.series_id, 2 AS look_back_years, false AS latest_only,
  coalesce(l.observations, []) AS observations
FROM sel LEFT JOIN l ON l.series_id = sel.series_id
