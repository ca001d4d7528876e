SELECT ticker, date, lower_band, upper_band, bb_position
FROM bar_indicators
WHERE series = 'feed'
