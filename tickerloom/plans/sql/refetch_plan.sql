WITH sessions AS (
    SELECT DISTINCT date FROM index_bars
    WHERE ticker = 'SPY' AND date BETWEEN DATE '2022-04-15' AND DATE '2024-06-13'
), beginnings AS (
    SELECT ticker, min(date) AS first_bar
    FROM universe_load LEFT JOIN winning_deliveries USING (ticker)
    GROUP BY ticker
), due AS (
    SELECT ticker, date FROM beginnings JOIN sessions ON date >= coalesce(first_bar, date)
), judged AS (
    SELECT ticker, date, CASE
        WHEN bar_id IS NULL THEN 'missing'
        WHEN fetched_at < date + INTERVAL 20 HOUR THEN 'provisional'
        WHEN list_count([open, high, low, close, volume]) < 5 THEN 'incomplete'
    END AS fault
    FROM due LEFT JOIN winning_deliveries USING (ticker, date)
), runs AS (
    SELECT *, count(*) FILTER (fault IS NULL) OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM judged
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (fault = 'missing') AS n_missing,
       count(*) FILTER (fault = 'provisional') AS n_provisional,
       count(*) FILTER (fault = 'incomplete') AS n_incomplete
FROM runs
WHERE fault IS NOT NULL
GROUP BY ticker, run
