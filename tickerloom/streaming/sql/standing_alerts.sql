SELECT ticker, date, ret_1d, vol_spike,
       printf('%.1f%% on %.1fx volume', ret_1d * 100, vol_spike) AS reason
FROM bar_indicators
WHERE series = 'feed' AND bar_no >= 25 AND abnormal
