SELECT ticker, date, atr_14, atr_pct, vol_compression
FROM bar_indicators
WHERE series = 'feed'
