-- Per symbol and day, trades later than one day and the worst delay in whole seconds.
WITH t AS (SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, price, size, venue, received_at,
    CAST(timezone('UTC', ts) AS DATE) AS trade_date
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND symbol IS NOT NULL AND ts IS NOT NULL
    AND received_at >= ts)
SELECT symbol, trade_date, count(*) AS late_trades, max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000))::BIGINT AS max_delay_seconds
FROM t WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000 GROUP BY symbol, trade_date
