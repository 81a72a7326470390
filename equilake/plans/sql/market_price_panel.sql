-- Weekly OHLC4 of each market symbol over the two years up to the latest landed bar, on the union of bar dates.
WITH b AS (SELECT DISTINCT ON (symbol, bar_start) * FROM price_bars),
a AS (SELECT max(bar_start) AS as_of FROM price_bars),
sel AS (SELECT series_id AS symbol, name FROM series_catalogue WHERE source = 'market'),
k AS (
  SELECT b.symbol, b.bar_start,
    CASE WHEN isnan((open + high + low + close) / 4) THEN NULL ELSE (open + high + low + close) / 4 END AS ohlc4
  FROM b, a
  WHERE b.symbol IN (SELECT symbol FROM sel)
    AND b.bar_start BETWEEN CAST(a.as_of - INTERVAL 730 DAY AS DATE) AND a.as_of),
d AS (SELECT DISTINCT bar_start FROM k)
SELECT sel.name, sel.symbol, d.bar_start, k.ohlc4
FROM sel CROSS JOIN d LEFT JOIN k ON k.symbol = sel.symbol AND k.bar_start = d.bar_start
