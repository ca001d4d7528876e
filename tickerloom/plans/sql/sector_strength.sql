WITH members AS (
  SELECT sector, count(DISTINCT ticker) AS n_members FROM eligible_bars GROUP BY sector
)
SELECT date, sector, n_members,
       avg(ret_3d) AS sector_ret_3d,
       count(*) FILTER (ret_3d > 0) / n_members AS sector_breadth,
       sector_ret_3d - any_value(spy_ret_3d) AS sector_vs_market
FROM eligible_indicators JOIN members USING (sector) JOIN market_return USING (date)
GROUP BY date, sector, n_members
