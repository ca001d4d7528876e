WITH limits AS (
  SELECT side, tail_pct, unnest(range(lowest, lowest + 21))::INT AS score_pct
  FROM (VALUES ('buy', 50), ('short', 15)) s(side, lowest), (VALUES (5), (10), (20)) t(tail_pct)
), met AS (
  SELECT limits.*, date, quintile, forward_return
  FROM rankings_backfill JOIN quintile_labels USING (ticker, date), limits
  WHERE if(side = 'buy',
           cross_rank >= (100 - tail_pct) / 100 AND (score > score_pct / 100 OR bounce_score > 0.6),
           cross_rank <= tail_pct / 100 AND score < score_pct / 100
           AND ret_20d > -0.10 AND bounce_score <= 0.4)
)
SELECT side, tail_pct, score_pct,
       count(date) AS n_candidates,
       count(DISTINCT date) AS n_dates,
       count(quintile) AS n_judged,
       avg(forward_return) FILTER (quintile IS NOT NULL) AS mean_forward_return,
       avg(if(side = 'buy', quintile >= 3, quintile <= 1)::INT) AS hit_rate
FROM limits LEFT JOIN met USING (side, tail_pct, score_pct)
GROUP BY side, tail_pct, score_pct
