-- Nine tests of each fiscal year, six of them against the same day a year earlier.
WITH m AS (SELECT * FROM {statement_items_merge}),
y AS (
  SELECT ticker, period_end,
    max(value) FILTER (statement = 'balance_sheet' AND item_key = 'total_assets') AS assets,
    max(value) FILTER (statement = 'balance_sheet' AND item_key = 'total_debt') AS debt,
    max(value) FILTER (statement = 'balance_sheet' AND item_key = 'working_capital') AS capital,
    max(value) FILTER (statement = 'balance_sheet' AND item_key = 'ordinary_shares_number') AS shares,
    max(value) FILTER (statement = 'income_statement' AND item_key = 'total_revenue') AS revenue,
    max(value) FILTER (statement = 'income_statement' AND item_key = 'gross_profit') AS gross,
    max(value) FILTER (statement = 'income_statement' AND item_key = 'net_income') AS income,
    max(value) FILTER (statement = 'cash_flow' AND item_key = 'operating_cash_flow') AS cash
  FROM m GROUP BY ALL),
r AS (SELECT *, CASE WHEN assets > 0 THEN income / assets END AS roa, CASE WHEN assets > 0 THEN debt / assets END AS lev,
  CASE WHEN assets > 0 THEN capital / assets END AS liq, CASE WHEN revenue > 0 THEN gross / revenue END AS mar,
  CASE WHEN assets > 0 THEN revenue / assets END AS tur FROM y),
t AS (
  SELECT a.ticker, a.period_end, a.income > 0 AS profitable, a.cash > 0 AS cash_positive, a.cash > a.income AS cash_backed,
    a.roa > b.roa AS roa_up, a.lev < b.lev AS debt_down, a.liq > b.liq AS liquidity_up, a.shares <= b.shares AS no_new_shares,
    a.mar > b.mar AS margin_up, a.tur > b.tur AS turnover_up
  FROM r a LEFT JOIN r b ON b.ticker = a.ticker AND b.period_end = CAST(a.period_end - INTERVAL 12 MONTH AS DATE))
SELECT *, len(list_filter([profitable, cash_positive, cash_backed, roa_up, debt_down, liquidity_up, no_new_shares, margin_up,
    turnover_up], lambda x: x IS NOT NULL))::INTEGER AS n_known,
  len(list_filter([profitable, cash_positive, cash_backed, roa_up, debt_down, liquidity_up, no_new_shares, margin_up,
    turnover_up], lambda x: x))::INTEGER AS score
FROM t
