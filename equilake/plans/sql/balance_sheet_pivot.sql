-- Balance sheet, one row per ticker and period, one column per default item.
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
  max(value) FILTER (WHERE item_key = 'total_assets') AS total_assets,
  max(value) FILTER (WHERE item_key = 'total_liabilities_net_minority_interest') AS total_liabilities_net_minority_interest,
  max(value) FILTER (WHERE item_key = 'stockholders_equity') AS stockholders_equity,
  max(value) FILTER (WHERE item_key = 'total_debt') AS total_debt,
  max(value) FILTER (WHERE item_key = 'cash_and_cash_equivalents') AS cash_and_cash_equivalents,
  max(value) FILTER (WHERE item_key = 'working_capital') AS working_capital,
  max(value) FILTER (WHERE item_key = 'invested_capital') AS invested_capital,
  max(value) FILTER (WHERE item_key = 'net_tangible_assets') AS net_tangible_assets,
  max(value) FILTER (WHERE item_key = 'net_ppe') AS net_ppe,
  max(value) FILTER (WHERE item_key = 'ordinary_shares_number') AS ordinary_shares_number
FROM m WHERE statement = 'balance_sheet' GROUP BY ticker, period_end
