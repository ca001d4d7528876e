SELECT ticker, date, label_date, forward_return
FROM bar_indicators
WHERE series = 'feed'
