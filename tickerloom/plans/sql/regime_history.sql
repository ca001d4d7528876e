WITH daily AS (
  SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS change, row_number() OVER w AS bar_no
  FROM index_closes
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
), measured AS (
  SELECT ticker, date,
         CASE WHEN bar_no >= 22 THEN close / nullif(lag(close, 20) OVER w, 0) - 1 END AS ret_20d,
         CASE WHEN bar_no >= 22 AND count(change) OVER w20 = 20
              THEN stddev_samp(change) OVER w20 END AS vol_20d
  FROM daily
  WINDOW w AS (PARTITION BY ticker ORDER BY date), w20 AS (w ROWS 19 PRECEDING)
)
SELECT *,
       CASE WHEN ret_20d > 0.02 AND vol_20d < 0.012 THEN 'trend_up'
            WHEN ret_20d < -0.02 AND vol_20d > 0.012 THEN 'volatile_down'
            ELSE 'choppy' END AS regime_name,
       CASE regime_name WHEN 'trend_up' THEN 1 WHEN 'volatile_down' THEN -1 ELSE 0 END AS regime
FROM measured
