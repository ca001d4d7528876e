SELECT ticker, date, dist_5d_high, dist_20d_high
FROM bar_indicators
WHERE series = 'feed'
