SELECT tag,
       count(*) AS n_rows,
       count(DISTINCT ticker) AS n_tickers,
       avg(forward_return) AS mean_forward_return,
       avg((quintile >= 3)::INT) AS top_share,
       avg((quintile <= 1)::INT) AS bottom_share
FROM (SELECT ticker, date, unnest(tags) AS tag FROM bar_tags)
JOIN quintile_labels USING (ticker, date)
WHERE quintile IS NOT NULL
GROUP BY tag
