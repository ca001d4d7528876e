WITH days AS (
  SELECT ticker, date,
         count(*) AS n_rows,
         count(DISTINCT bar_id) AS n_deliveries,
         count(DISTINCT close) FILTER (isfinite(close)) > 1 AS revised,
         min(fetched_at) > date + TIME '21:30:00' AS late
  FROM daily_bars
  GROUP BY ticker, date
), spans AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM days GROUP BY ticker
), skipped AS (
  SELECT spans.ticker, count(DISTINCT i.date) AS n
  FROM spans
  JOIN index_bars i ON i.ticker = 'SPY' AND i.date BETWEEN first_date AND last_date
  ANTI JOIN days ON days.ticker = spans.ticker AND days.date = i.date
  GROUP BY spans.ticker
)
SELECT ticker,
       sum(n_rows)::BIGINT AS n_rows,
       sum(n_deliveries)::BIGINT AS n_deliveries,
       count(*) AS n_dates,
       count(*) FILTER (revised) AS n_revised,
       count(*) FILTER (late) AS n_late,
       count(*) FILTER (close IS NULL) AS n_no_close,
       coalesce(max(skipped.n), 0) AS n_skipped
FROM days
JOIN current_bars USING (ticker, date)
LEFT JOIN skipped USING (ticker)
GROUP BY ticker
