-- Prices and volume of every market symbol over 730 days up to the latest landed bar, on the union of bar dates.
WITH b AS (SELECT DISTINCT ON (symbol, bar_start) * FROM price_bars),
a AS (SELECT max(bar_start) AS as_of FROM price_bars),
sel AS (SELECT series_id AS symbol, any_value(name) AS name FROM series_catalogue WHERE source = 'market' GROUP BY 1),
k AS (
  SELECT b.* FROM b, a
  WHERE b.symbol IN (SELECT symbol FROM sel)
    AND b.bar_start BETWEEN CAST(a.as_of - INTERVAL 730 DAY AS DATE) AND a.as_of),
d AS (SELECT DISTINCT bar_start FROM k)
SELECT sel.name, sel.symbol, d.bar_start, k.open, k.high, k.low, k.close, k.volume
FROM sel CROSS JOIN d LEFT JOIN k ON k.symbol = sel.symbol AND k.bar_start = d.bar_start
