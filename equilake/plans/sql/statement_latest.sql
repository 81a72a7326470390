-- Every merged item of each ticker's and statement's latest period.
WITH k AS (
  SELECT ticker, statement, period_end,
    lower(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(item,
    '(\w) ([A-Z][a-z])', '\1_\2', 'g'), '(\w) ([A-Z][a-z])', '\1_\2', 'g'),
    '([^_])([A-Z][a-z])', '\1_\2', 'g'), '([^_])([A-Z][a-z])', '\1_\2', 'g'),
    '[^A-Za-z0-9]', '_', 'g')) AS item_key,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM statement_items),
m AS (
  SELECT ticker, statement, period_end, item_key,
    arg_max_null(value, (fetched_at, CASE WHEN value IS NULL THEN 0 ELSE 1 END, coalesce(value, 0))) AS value,
    max(fetched_at) AS fetched_at, count(DISTINCT value) >= 2 AS restated
  FROM k GROUP BY ticker, statement, period_end, item_key)
SELECT ticker, statement, period_end, item_key, value FROM m
WHERE period_end = (SELECT max(period_end) FROM m m2 WHERE m2.ticker = m.ticker AND m2.statement = m.statement)
