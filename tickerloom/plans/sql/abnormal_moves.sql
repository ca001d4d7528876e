WITH known AS (
  SELECT *, max(bar_no) OVER (PARTITION BY ticker) AS n_bars
  FROM bar_indicators
  WHERE series = 'feed' AND date <= DATE '2024-06-13'
)
SELECT ticker, date, ret_1d, vol_spike,
       printf('%.1f%% on %.1fx volume', ret_1d * 100, vol_spike) AS reason
FROM known
WHERE n_bars >= 25 AND bar_no > n_bars - 5 AND abnormal AND volume_20 > 0
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) = 1
