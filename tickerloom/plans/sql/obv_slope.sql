SELECT ticker, date, obv_slope
FROM bar_indicators
WHERE series = 'feed'
