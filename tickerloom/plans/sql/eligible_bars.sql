SELECT ticker, date, coalesce(sector, 'Unknown') AS sector, open, high, low, close, volume
FROM current_bars
JOIN universe_load USING (ticker)
JOIN ticker_eligibility USING (ticker)
WHERE status = 'eligible'
  AND close IS NOT NULL
  AND date BETWEEN DATE '2022-04-15' AND DATE '2024-06-13'
