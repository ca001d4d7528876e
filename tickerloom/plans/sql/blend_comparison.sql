WITH weights (blend, on_model, on_momentum, on_bounce) AS (
  VALUES ('default', 0.55, 0.25, 0.20), ('documented', 0.60, 0.40, 0),
         ('model', 1, 0, 0), ('momentum', 0, 1, 0), ('bounce', 0, 0, 1)
), ranked AS (
  SELECT blend, forward_return,
         (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY blend, date) AS place
  FROM rankings_backfill JOIN quintile_labels USING (ticker, date), weights
  WINDOW w AS (PARTITION BY blend, date
               ORDER BY on_model * model_score + on_momentum * momentum + on_bounce * bounce_score)
)
SELECT blend,
       count(forward_return) FILTER (place >= 0.90) AS n_top,
       avg(forward_return) FILTER (place >= 0.90) AS top_return,
       count(forward_return) FILTER (place <= 0.10) AS n_bottom,
       avg(forward_return) FILTER (place <= 0.10) AS bottom_return
FROM weights LEFT JOIN ranked USING (blend)
GROUP BY blend
