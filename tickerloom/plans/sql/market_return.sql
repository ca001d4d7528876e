SELECT date, count(ret_3d) AS n_returns, avg(ret_3d) AS spy_ret_3d
FROM eligible_indicators
GROUP BY date
