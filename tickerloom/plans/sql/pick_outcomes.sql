SELECT side, confidence, regime_name,
       count(*) AS n_picks,
       count(quintile) AS n_judged,
       avg(forward_return) FILTER (quintile IS NOT NULL) AS mean_forward_return,
       avg(if(side = 'buy', quintile >= 3, quintile <= 1)::INT) AS hit_rate
FROM picks_backfill JOIN quintile_labels USING (ticker, date)
GROUP BY side, confidence, regime_name
