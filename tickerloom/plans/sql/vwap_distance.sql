SELECT ticker, date, vwap, vwap_dist
FROM bar_indicators
WHERE series = 'feed'
