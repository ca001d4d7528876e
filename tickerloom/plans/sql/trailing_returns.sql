SELECT ticker, date, ret_1d, ret_3d, ret_5d, ret_10d, ret_20d, accel_5v20, gap
FROM bar_indicators
WHERE series = 'feed'
