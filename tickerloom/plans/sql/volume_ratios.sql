SELECT ticker, date, vol_ratio_5_20, vol_spike, vol_price_div
FROM bar_indicators
WHERE series = 'feed'
