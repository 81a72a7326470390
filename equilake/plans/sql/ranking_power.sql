-- Rank correlation of each signal with the returns up to the next snapshot.
WITH d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS until
  FROM (SELECT DISTINCT snapshot_date FROM fundamentals) QUALIFY until IS NOT NULL),
r AS (
  SELECT symbol AS ticker, snapshot_date, arg_max(close, bar_start) / arg_min(open, bar_start) - 1 AS ret
  FROM {price_bars_ingest} b JOIN d ON bar_start >= snapshot_date AND bar_start < until
  GROUP BY ALL HAVING arg_min(open, bar_start) > 0),
s AS (
  SELECT 'magic_formula' AS signal, ticker, snapshot_date, total_rank AS v FROM {magic_formula}
  UNION ALL SELECT 'composite', ticker, snapshot_date, position FROM {composite_score}
  UNION ALL SELECT 'graham', ticker, snapshot_date, current_price_graham_comparison FROM {graham_number} WHERE current_price_graham_comparison > 0
  UNION ALL SELECT 'lynch', ticker, snapshot_date, current_price_lynch_comparison FROM {lynch_value} WHERE current_price_lynch_comparison > 0),
k AS (
  SELECT signal, snapshot_date,
    rank() OVER (PARTITION BY signal, snapshot_date ORDER BY v) + (count(*) OVER (PARTITION BY signal, snapshot_date, v) - 1) / 2 AS a,
    rank() OVER (PARTITION BY signal, snapshot_date ORDER BY ret) + (count(*) OVER (PARTITION BY signal, snapshot_date, ret) - 1) / 2 AS b
  FROM s JOIN r USING (ticker, snapshot_date) WHERE v IS NOT NULL)
SELECT signal, snapshot_date, count(*) AS n_tickers,
  CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN round(corr(a, b), 6) END AS rank_correlation
FROM k GROUP BY ALL
