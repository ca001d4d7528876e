SELECT count(*) AS n_rows,
       avg((prediction = quintile)::INT) AS accuracy,
       count(*) FILTER (prediction >= 3) AS n_top,
       coalesce(avg((quintile >= 3)::INT) FILTER (prediction >= 3), 0) AS hit_rate
FROM held_out_predictions
