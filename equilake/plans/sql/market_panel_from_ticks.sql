-- Weekly OHLC4 of each market symbol from valid trades over the two years up to the latest week.
WITH t AS (SELECT DISTINCT ON (trade_id) trade_id, symbol, ts, price, size, venue, received_at,
    CAST(timezone('UTC', ts) AS DATE) AS trade_date
  FROM ticks
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND symbol IS NOT NULL AND ts IS NOT NULL
    AND received_at >= ts),
b AS (SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS bar_start,
        (arg_min(price, (ts, trade_id)) + max(price) + min(price) + arg_max(price, (ts, trade_id))) / 4 AS ohlc4
      FROM t GROUP BY 1, 2),
a AS (SELECT max(bar_start) AS as_of FROM b),
sel AS (SELECT series_id AS symbol, name FROM series_catalogue WHERE source = 'market'),
k AS (SELECT b.* FROM b, a WHERE b.symbol IN (SELECT symbol FROM sel)
        AND b.bar_start BETWEEN CAST(a.as_of - INTERVAL 730 DAY AS DATE) AND a.as_of),
d AS (SELECT DISTINCT bar_start FROM k)
SELECT sel.name, sel.symbol, d.bar_start, k.ohlc4
FROM sel CROSS JOIN d LEFT JOIN k ON k.symbol = sel.symbol AND k.bar_start = d.bar_start
