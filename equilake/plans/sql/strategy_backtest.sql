-- Mean return of each strategy's tickers from one snapshot to the next, and the growth so far.
WITH d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS until
  FROM (SELECT DISTINCT snapshot_date FROM fundamentals) QUALIFY until IS NOT NULL),
u AS (SELECT DISTINCT ticker, snapshot_date FROM fundamentals),
r AS (
  SELECT symbol AS ticker, snapshot_date, arg_max(close, bar_start) / arg_min(open, bar_start) - 1 AS ret
  FROM {price_bars_ingest} b JOIN d ON bar_start >= snapshot_date AND bar_start < until
  GROUP BY ALL HAVING arg_min(open, bar_start) > 0),
held AS (
  SELECT 'magic_formula' AS strategy, snapshot_date, ticker FROM {magic_formula_top20}
  UNION ALL SELECT preset, snapshot_date, ticker FROM {screen_filter}),
m AS (SELECT strategy, snapshot_date, count(*) AS n_held, count(ret) AS n_priced, avg(ret) AS mean_return
  FROM held LEFT JOIN r USING (ticker, snapshot_date) GROUP BY ALL),
ur AS (SELECT snapshot_date, avg(ret) AS universe_return FROM u JOIN r USING (ticker, snapshot_date) GROUP BY ALL)
SELECT strategy, snapshot_date, coalesce(n_held, 0) AS n_held, coalesce(n_priced, 0) AS n_priced, mean_return, universe_return,
  product(1 + coalesce(mean_return, 0)) OVER (PARTITION BY strategy ORDER BY snapshot_date) AS growth
FROM (SELECT unnest(['magic_formula', 'quality_mega', 'quality_broad']) AS strategy, snapshot_date FROM d)
LEFT JOIN m USING (strategy, snapshot_date) LEFT JOIN ur USING (snapshot_date)
