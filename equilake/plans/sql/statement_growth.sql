-- Year-over-year growth of revenue, EBIT and net income.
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
  FROM k GROUP BY ticker, statement, period_end, item_key),
c AS (SELECT ticker, period_end, item_key, value FROM m
      WHERE statement = 'income_statement' AND item_key IN ('total_revenue', 'ebit', 'net_income'))
SELECT c.ticker, c.period_end, c.item_key, c.value, p.value AS prior_value,
  CASE WHEN p.value <> 0 THEN (c.value - p.value) / abs(p.value) END AS growth
FROM c LEFT JOIN c p ON p.ticker = c.ticker AND p.item_key = c.item_key
  AND p.period_end = CAST(c.period_end - INTERVAL 12 MONTH AS DATE)
