-- Average of open, high, low and close of every landed bar.
SELECT symbol, bar_start, CASE WHEN isnan((open + high + low + close) / 4) THEN NULL ELSE (open + high + low + close) / 4 END AS ohlc4
FROM (SELECT DISTINCT ON (symbol, bar_start) * FROM price_bars)
