-- Earnings yield beside the median of the ten industry peers nearest in size, from all pairs.
WITH e AS (
  SELECT DISTINCT ticker, snapshot_date, industry, market_cap, ebit / enterprise_value AS earnings_yield FROM fundamentals
  WHERE industry IS NOT NULL AND isfinite(ebit) AND isfinite(market_cap) AND market_cap > 0
    AND isfinite(enterprise_value) AND enterprise_value <> 0),
p AS (
  SELECT a.ticker, a.snapshot_date, b.earnings_yield FROM e a JOIN e b
    ON a.snapshot_date = b.snapshot_date AND a.industry = b.industry AND a.ticker <> b.ticker
  QUALIFY row_number() OVER (PARTITION BY a.snapshot_date, a.ticker
    ORDER BY greatest(a.market_cap, b.market_cap) / least(a.market_cap, b.market_cap), b.ticker) <= 10),
m AS (SELECT ticker, snapshot_date, count(*) AS n, median(earnings_yield) AS med FROM p GROUP BY ALL)
SELECT ticker, snapshot_date, industry, earnings_yield, coalesce(n, 0)::INTEGER AS n_peers, med AS peer_earnings_yield,
  earnings_yield - med AS excess_yield
FROM e LEFT JOIN m USING (ticker, snapshot_date)
