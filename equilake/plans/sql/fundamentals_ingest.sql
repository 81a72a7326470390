-- Clean fundamentals: NaN as NULL, one row per (ticker, snapshot_date).
WITH f AS (SELECT DISTINCT ON (ticker, snapshot_date) ticker, snapshot_date, company, sector, sector_key, industry, country,
  CASE WHEN isnan(market_cap) THEN NULL ELSE market_cap END AS market_cap,
  CASE WHEN isnan(debt_eq) THEN NULL ELSE debt_eq END AS debt_eq,
  CASE WHEN isnan(eps_growth_5y) THEN NULL ELSE eps_growth_5y END AS eps_growth_5y,
  CASE WHEN isnan(roa) THEN NULL ELSE roa END AS roa,
  CASE WHEN isnan(p_fcf) THEN NULL ELSE p_fcf END AS p_fcf,
  CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price,
  CASE WHEN isnan(trailing_eps) THEN NULL ELSE trailing_eps END AS trailing_eps,
  CASE WHEN isnan(book_value) THEN NULL ELSE book_value END AS book_value,
  CASE WHEN isnan(earnings_growth) THEN NULL ELSE earnings_growth END AS earnings_growth,
  CASE WHEN isnan(ebit) THEN NULL ELSE ebit END AS ebit,
  CASE WHEN isnan(enterprise_value) THEN NULL ELSE enterprise_value END AS enterprise_value,
  CASE WHEN isnan(working_capital) THEN NULL ELSE working_capital END AS working_capital,
  CASE WHEN isnan(net_tangible_assets) THEN NULL ELSE net_tangible_assets END AS net_tangible_assets
FROM fundamentals)
SELECT * FROM f
