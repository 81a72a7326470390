-- Earnings-yield quartiles per snapshot and sector key: values at nearest ranks round(n/4), round(n/2), round(3n/4).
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
FROM fundamentals),
m AS (
  SELECT ticker, snapshot_date, sector_key,
    CASE WHEN enterprise_value = 0 THEN (CASE WHEN ebit > 0 THEN 'Infinity'::DOUBLE WHEN ebit < 0 THEN '-Infinity'::DOUBLE END)
         ELSE ebit / enterprise_value END AS earnings_yield,
    CASE WHEN working_capital + net_tangible_assets = 0 THEN (CASE WHEN ebit > 0 THEN 'Infinity'::DOUBLE WHEN ebit < 0 THEN '-Infinity'::DOUBLE END)
         ELSE ebit / (working_capital + net_tangible_assets) END AS return_on_capital
  FROM f
  WHERE ticker IS NOT NULL AND sector_key IS NOT NULL AND enterprise_value IS NOT NULL AND ebit IS NOT NULL
    AND working_capital IS NOT NULL AND net_tangible_assets IS NOT NULL),
r AS (
  SELECT *,
    CASE WHEN earnings_yield IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date ORDER BY earnings_yield DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY snapshot_date, earnings_yield) - 1) / 2.0 END AS earnings_yield_rank,
    CASE WHEN return_on_capital IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date ORDER BY return_on_capital DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY snapshot_date, return_on_capital) - 1) / 2.0 END AS return_on_capital_rank,
    CASE WHEN earnings_yield IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date, sector_key ORDER BY earnings_yield DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY snapshot_date, sector_key, earnings_yield) - 1) / 2.0 END AS ey_sector_rank,
    CASE WHEN return_on_capital IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date, sector_key ORDER BY return_on_capital DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY snapshot_date, sector_key, return_on_capital) - 1) / 2.0 END AS roc_sector_rank
  FROM m),
mf AS (
  SELECT ticker, snapshot_date, sector_key, earnings_yield, return_on_capital, earnings_yield_rank,
    return_on_capital_rank, earnings_yield_rank + return_on_capital_rank AS total_rank,
    ey_sector_rank + roc_sector_rank AS total_sector_rank
  FROM r),
g AS (
  SELECT snapshot_date, sector_key, count(*) AS n, list_sort(list(earnings_yield)) AS v
  FROM mf WHERE isfinite(earnings_yield) GROUP BY snapshot_date, sector_key)
SELECT snapshot_date, sector_key, n,
  v[greatest(1, round(n * 0.25))::BIGINT] AS q25,
  v[greatest(1, round(n * 0.50))::BIGINT] AS q50,
  v[greatest(1, round(n * 0.75))::BIGINT] AS q75
FROM g
