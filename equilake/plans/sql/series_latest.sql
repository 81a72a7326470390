-- Latest non-null value of every series on or before the latest payload fetch date.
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
a AS (SELECT CAST(timezone('UTC', max(fetched_at)) AS DATE) AS as_of FROM macro_payloads)
SELECT series_id, (SELECT name FROM series_catalogue c WHERE c.series_id = lo.series_id) AS name,
  max(date) AS date, arg_max(value, date) AS value
FROM lo, a WHERE value IS NOT NULL AND date <= a.as_of GROUP BY series_id
