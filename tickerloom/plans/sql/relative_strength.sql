SELECT ticker, date, rsi_5, rsi_14
FROM bar_indicators
WHERE series = 'feed'
