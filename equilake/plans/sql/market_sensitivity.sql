-- Beta and correlation of each stock's weekly returns with each market symbol's.
WITH r AS (SELECT symbol, bar_start, weekly_return AS r FROM {weekly_returns} WHERE isfinite(weekly_return)),
c AS (SELECT series_id, name FROM series_catalogue WHERE source = 'market')
SELECT s.symbol, c.series_id AS factor, c.name AS factor_name, count(*) AS n_weeks,
  CASE WHEN min(f.r) < max(f.r) THEN covar_pop(s.r, f.r) / var_pop(f.r) END AS beta,
  CASE WHEN min(f.r) < max(f.r) AND min(s.r) < max(s.r) THEN corr(s.r, f.r) END AS correlation
FROM r s JOIN r f USING (bar_start) JOIN c ON c.series_id = f.symbol
WHERE s.symbol NOT IN (SELECT series_id FROM c) GROUP BY ALL HAVING count(*) >= 2
