SELECT ticker, date, bar_no AS n_bars, close, rsi_5, rsi_14, atr_pct, vol_compression
FROM bar_indicators
WHERE series = 'feed'
QUALIFY date = max(date) OVER (PARTITION BY ticker)
