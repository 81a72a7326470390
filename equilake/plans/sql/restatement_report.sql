-- Items whose non-null value changed between fetches, with first and last value.
WITH k AS (
  SELECT ticker, statement, period_end,
    lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(item,
    '(\w) ([A-Z][a-z])', '\1_\2', 'g'), '(\w) ([A-Z][a-z])', '\1_\2', 'g'),
    '([^_])([A-Z][a-z])', '\1_\2', 'g'), '([^_])([A-Z][a-z])', '\1_\2', 'g'),
    '[^A-Za-z0-9]', '_', 'g')) AS item_key,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM statement_items),
r AS (
  SELECT ticker, statement, period_end, item_key,
    arg_min(value, (fetched_at, value)) AS first_value, arg_max(value, (fetched_at, value)) AS last_value
  FROM k WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) >= 2)
SELECT *, last_value - first_value AS change,
  CASE WHEN first_value <> 0 THEN (last_value - first_value) / abs(first_value) END AS pct_change
FROM r
