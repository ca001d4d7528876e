SELECT u.ticker,
       count(b.date) AS n_bars,
       max(b.date) AS last_date,
       avg(b.volume) AS mean_volume,
       CASE WHEN n_bars = 0 THEN 'no_data'
            WHEN n_bars < 100 THEN 'short_history'
            WHEN mean_volume < 1000000 THEN 'illiquid'
            ELSE 'eligible' END AS status
FROM universe_load u
LEFT JOIN current_bars b
  ON b.ticker = u.ticker
 AND b.close IS NOT NULL
 AND b.date BETWEEN DATE '2022-04-15' AND DATE '2024-06-13'
GROUP BY u.ticker
