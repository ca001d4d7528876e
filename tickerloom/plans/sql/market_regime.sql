WITH recent AS (
  SELECT close,
         close / nullif(lag(close) OVER (ORDER BY date), 0) - 1 AS change,
         row_number() OVER (ORDER BY date DESC) AS age
  FROM index_closes
  WHERE ticker = 'SPY' AND date BETWEEN DATE '2024-04-14' AND DATE '2024-06-13'
), measured AS (
  SELECT count(*) AS n_closes,
         CASE WHEN n_closes >= 22
              THEN max(close) FILTER (age = 1) / nullif(max(close) FILTER (age = 21), 0) - 1
         END AS ret_20d,
         CASE WHEN n_closes >= 22 AND count(change) FILTER (age <= 20) = 20
              THEN stddev_samp(change) FILTER (age <= 20) END AS vol_20d
  FROM recent
)
SELECT *,
       CASE WHEN ret_20d > 0.02 AND vol_20d < 0.012 THEN 'trend_up'
            WHEN ret_20d < -0.02 AND vol_20d > 0.012 THEN 'volatile_down'
            ELSE 'choppy' END AS regime_name,
       CASE regime_name WHEN 'trend_up' THEN 1 WHEN 'volatile_down' THEN -1 ELSE 0 END AS regime
FROM measured
