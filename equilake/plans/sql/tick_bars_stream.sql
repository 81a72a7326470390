-- Daily bars of valid trades that arrived within one day of their trade time.
WITH t AS (SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, price, size, venue, received_at,
    CAST(timezone('UTC', ts) AS DATE) AS trade_date
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND symbol IS NOT NULL AND ts IS NOT NULL
    AND received_at >= ts)
SELECT symbol, trade_date AS bar_date, arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (ts, trade_id)) AS close, sum(size) AS volume, count(*) AS trades
FROM t WHERE epoch_us(received_at) - epoch_us(ts) <= 86400000000 GROUP BY symbol, trade_date
