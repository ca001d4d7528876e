WITH forecasts AS (
  SELECT quintile, unnest([0, 1, 2, 3, 4]) AS class_no, unnest([p0, p1, p2, p3, p4]) AS probability
  FROM chronological_split JOIN saved_model_predictions USING (ticker, date)
  WHERE subset = 'validation'
)
SELECT class_no,
       floor(probability * 100 / 5)::INT * 5 AS from_percent,
       count(*) AS n_rows,
       avg(probability) AS mean_probability,
       avg((quintile = class_no)::INT) AS observed_share
FROM forecasts
GROUP BY 1, 2
