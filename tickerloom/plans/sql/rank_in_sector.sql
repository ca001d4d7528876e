SELECT ticker, date, sector, ret_5d,
       CASE WHEN ret_5d IS NOT NULL
            THEN (rank() OVER w + count(*) OVER w) / 2
                 / count(ret_5d) OVER (PARTITION BY date, sector) END AS rank_in_sector
FROM eligible_indicators
WINDOW w AS (PARTITION BY date, sector ORDER BY ret_5d NULLS LAST)
