-- The three sets of bars that indicators are computed on, numbered along each ticker.
SELECT *,
       row_number() OVER w AS bar_no,
       lag(close) OVER w AS previous,
       greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range
FROM (
  SELECT 'feed' AS series, ticker, date, open, high, low, close, volume FROM current_bars
  UNION ALL
  SELECT 'eligible', ticker, date, open, high, low, close, volume FROM eligible_bars
  UNION ALL
  SELECT 'merged', ticker, date, open, high, low, close, volume FROM bars_upsert
)
WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY series, ticker ORDER BY date)
