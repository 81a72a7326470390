-- Symbols holding at least one percent of valid trades, with their share.
WITH t AS (SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, price, size, venue, received_at,
    CAST(timezone('UTC', ts) AS DATE) AS trade_date
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND symbol IS NOT NULL AND ts IS NOT NULL
    AND received_at >= ts)
SELECT symbol, share FROM (SELECT symbol, count(*) / (SELECT count(*) FROM t) AS share FROM t GROUP BY symbol)
WHERE share >= 0.01
