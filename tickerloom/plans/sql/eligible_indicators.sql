SELECT i.*, b.sector
FROM bar_indicators i JOIN eligible_bars b USING (ticker, date)
WHERE series = 'eligible'
