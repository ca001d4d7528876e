WITH moved AS (
  SELECT ticker, date
  FROM eligible_indicators
  QUALIFY bar_no >= 25
      AND bool_or(abnormal) OVER (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING)
), scored AS (
  SELECT ticker, date, 0.55 * model_score + 0.25 * momentum + 0.20 * bounce_score AS score,
         model_score, momentum, bounce_score, ret_20d
  FROM saved_model_predictions
  JOIN feature_table USING (ticker, date)
  JOIN momentum_scores USING (ticker, date)
  ANTI JOIN moved USING (ticker, date)
)
SELECT *, (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY date) AS cross_rank
FROM scored
WINDOW w AS (PARTITION BY date ORDER BY score)
