SELECT date_trunc('quarter', date)::DATE AS quarter_start,
       list_min(list_filter(range(1, 11), lambda k: cross_rank <= k / 10))::INT AS decile,
       count(*) AS n_rows,
       avg(score) AS mean_score,
       avg(forward_return) AS mean_forward_return,
       avg((quintile >= 3)::INT) AS top_share
FROM rankings_backfill JOIN quintile_labels USING (ticker, date)
WHERE quintile IS NOT NULL
GROUP BY 1, 2
