-- Trades below both Graham number and Lynch value of the ticker's snapshot at the time.
WITH s AS (
  SELECT f.ticker, f.snapshot_date, lead(f.snapshot_date) OVER (PARTITION BY f.ticker ORDER BY f.snapshot_date) AS until,
    CASE WHEN graham_number > 0 AND peter_lynch_value > 0 THEN least(graham_number, peter_lynch_value) END AS threshold
  FROM (SELECT DISTINCT ticker, snapshot_date FROM fundamentals) f
  LEFT JOIN {graham_number} g USING (ticker, snapshot_date) LEFT JOIN {lynch_value} l USING (ticker, snapshot_date))
SELECT ticker, snapshot_date, threshold, count(*) AS n_trades, min(ts) AS first_ts, arg_min(price, (ts, trade_id)) AS first_price
FROM {ticks_ingest} t JOIN s ON s.ticker = t.symbol AND t.trade_date >= snapshot_date AND (until IS NULL OR t.trade_date < until)
WHERE price < threshold GROUP BY ALL
