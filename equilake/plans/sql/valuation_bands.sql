-- Weekly closes against Graham number and Lynch value of the snapshot current in each week.
WITH s AS (
  SELECT f.ticker, f.snapshot_date, lead(f.snapshot_date) OVER (PARTITION BY f.ticker ORDER BY f.snapshot_date) AS until,
    graham_number, peter_lynch_value
  FROM (SELECT DISTINCT ticker, snapshot_date FROM fundamentals) f
  LEFT JOIN {graham_number} g USING (ticker, snapshot_date) LEFT JOIN {lynch_value} l USING (ticker, snapshot_date)),
w AS (
  SELECT ticker, bar_start, close, unnest(['graham', 'lynch']) AS measure, unnest([graham_number, peter_lynch_value]) AS worth
  FROM {price_bars_ingest} b JOIN s ON s.ticker = b.symbol AND bar_start >= snapshot_date AND (until IS NULL OR bar_start < until)),
q AS (SELECT ticker, measure, bar_start, close / worth AS ratio FROM w
  WHERE isfinite(close) AND close > 0 AND isfinite(worth) AND worth > 0),
l AS (SELECT *, last_value(ratio) OVER (PARTITION BY ticker, measure ORDER BY bar_start
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest FROM q)
SELECT ticker, measure, count(*) AS n_weeks, max(bar_start) AS latest_week, any_value(latest) AS latest_ratio, min(ratio) AS low,
  median(ratio) AS median, max(ratio) AS high, count(*) FILTER (ratio < latest) / count(*) AS share_cheaper
FROM l GROUP BY ALL
