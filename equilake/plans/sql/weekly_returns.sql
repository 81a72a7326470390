-- Week-over-week close-to-close return per symbol from validated bars.
WITH b AS (SELECT DISTINCT ON (symbol, bar_start) symbol, bar_start, open, high, low, close, volume FROM price_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND high >= low AND high >= greatest(open, close) AND low <= least(open, close))
SELECT b.symbol, b.bar_start, b.close,
  CASE WHEN p.close IS NOT NULL AND p.close <> 0 THEN b.close / p.close - 1 END AS weekly_return
FROM b LEFT JOIN b p ON p.symbol = b.symbol AND p.bar_start = b.bar_start - INTERVAL 7 DAY
