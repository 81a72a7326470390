-- Latest valid trade per symbol by (ts, trade_id).
WITH t AS (SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, price, size, venue, received_at,
    CAST(timezone('UTC', ts) AS DATE) AS trade_date
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND symbol IS NOT NULL AND ts IS NOT NULL
    AND received_at >= ts)
SELECT symbol, arg_max(ts, (ts, trade_id)) AS ts, max_by(trade_id, (ts, trade_id)) AS trade_id,
  arg_max(price, (ts, trade_id)) AS price
FROM t GROUP BY symbol
