-- Valid vendor bars, one per symbol and week.
WITH b AS (SELECT DISTINCT ON (symbol, bar_start) symbol, bar_start, open, high, low, close, volume FROM price_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
    AND high >= low AND high >= greatest(open, close) AND low <= least(open, close))
SELECT * FROM b
