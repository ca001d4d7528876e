WITH listed AS (
  SELECT ticker, date, ret_3d, coalesce(sector, 'Unknown') AS sector
  FROM trailing_returns JOIN universe_load USING (ticker)
), members AS (
  SELECT sector, count(DISTINCT ticker) AS n_members FROM listed GROUP BY sector
)
SELECT date, sector,
       count(*) AS n_bars,
       avg(ret_3d) AS sector_ret_3d,
       count(*) FILTER (ret_3d > 0) / n_members AS sector_breadth
FROM listed JOIN members USING (sector)
GROUP BY date, sector, n_members
