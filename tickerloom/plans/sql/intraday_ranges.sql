SELECT ticker, date, intraday_range, close_in_range
FROM bar_indicators
WHERE series = 'feed'
