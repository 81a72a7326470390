-- Rank-sum scores of non-financial, non-utility tickers, in score order.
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
k AS (SELECT * FROM f WHERE sector IS NULL OR sector NOT IN ('Financial', 'Utilities')),
r AS (SELECT ticker, snapshot_date, sector, industry,
  CASE WHEN roa IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date ORDER BY roa DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY snapshot_date, roa) - 1) / 2.0 END AS a,
  CASE WHEN p_fcf IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date ORDER BY p_fcf ASC NULLS LAST)
       + (count(*) OVER (PARTITION BY snapshot_date, p_fcf) - 1) / 2.0 END AS b,
  CASE WHEN roa IS NOT NULL AND industry IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date, industry ORDER BY roa DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY snapshot_date, industry, roa) - 1) / 2.0 END AS c,
  CASE WHEN p_fcf IS NOT NULL AND industry IS NOT NULL THEN rank() OVER (PARTITION BY snapshot_date, industry ORDER BY p_fcf ASC NULLS LAST)
       + (count(*) OVER (PARTITION BY snapshot_date, industry, p_fcf) - 1) / 2.0 END AS d
  FROM k),
sc AS (SELECT ticker, snapshot_date, sector, industry, coalesce(a, 0) + coalesce(b, 0) AS score,
  coalesce(c, 0) + coalesce(d, 0) AS industry_score FROM r)
SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY industry_score, score, ticker) AS position FROM sc
