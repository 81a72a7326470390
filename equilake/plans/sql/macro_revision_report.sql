-- Observations listed by at least two valid payloads: first and last value, revised or not.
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
  FROM o)
SELECT series_id, date, count(DISTINCT payload_id)::INTEGER AS versions,
  arg_min_null(value, (fetched_at, payload_id)) AS first_value, arg_max_null(value, (fetched_at, payload_id)) AS last_value,
  (count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END)) > 1 AS revised
FROM obs WHERE date IS NOT NULL GROUP BY series_id, date HAVING count(DISTINCT payload_id) >= 2
