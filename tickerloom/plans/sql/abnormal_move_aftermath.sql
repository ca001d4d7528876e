SELECT sector,
       CASE WHEN ret_1d > 0.05 AND vol_spike > 3 THEN 'jump'
            WHEN ret_1d < -0.05 AND vol_spike > 3 THEN 'drop'
            ELSE 'ordinary' END AS kind,
       count(*) AS n_rows,
       avg(forward_return) AS mean_forward_return,
       median(forward_return) AS median_forward_return,
       stddev_samp(forward_return) AS sd_forward_return
FROM eligible_indicators
WHERE forward_return IS NOT NULL
GROUP BY 1, 2
