-- Cash flow statement, one row per ticker and period, one column per default item.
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
SELECT ticker, period_end,
  max(value) FILTER (WHERE item_key = 'operating_cash_flow') AS operating_cash_flow,
  max(value) FILTER (WHERE item_key = 'capital_expenditure') AS capital_expenditure,
  max(value) FILTER (WHERE item_key = 'free_cash_flow') AS free_cash_flow,
  max(value) FILTER (WHERE item_key = 'cash_dividends_paid') AS cash_dividends_paid,
  max(value) FILTER (WHERE item_key = 'repurchase_of_capital_stock') AS repurchase_of_capital_stock
FROM m WHERE statement = 'cash_flow' GROUP BY ticker, period_end
