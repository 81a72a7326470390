-- The vendor's weekly bar where valid, else the bar built from trades.
SELECT symbol, bar_start, CASE WHEN v.close IS NOT NULL THEN 'vendor' ELSE 'trades' END AS bar_source,
  CASE WHEN v.close IS NOT NULL THEN v.open ELSE t.open END AS open, CASE WHEN v.close IS NOT NULL THEN v.high ELSE t.high END AS high,
  CASE WHEN v.close IS NOT NULL THEN v.low ELSE t.low END AS low, coalesce(v.close, t.close) AS close,
  CASE WHEN v.close IS NOT NULL THEN v.volume ELSE t.volume END AS volume,
  CASE WHEN isfinite(t.close / v.close - 1) THEN t.close / v.close - 1 END AS close_gap
FROM {price_bars_ingest} v FULL JOIN {weekly_bars_from_ticks} t USING (symbol, bar_start)
