WITH compared AS (
  SELECT file_id, ticker, date, m.close / b.close AS ratio, abs(ratio - 1) > 0.01 AS changed
  FROM bars_upsert m JOIN current_bars b USING (ticker, date)
  WHERE action = 'updated' AND m.close > 0 AND b.close > 0
)
SELECT file_id, ticker,
       count(*) AS n_compared,
       count(*) FILTER (changed) AS n_changed,
       min(date) FILTER (changed) AS first_changed,
       max(date) FILTER (changed) AS last_changed,
       exp(avg(ln(ratio)) FILTER (changed)) AS factor,
       n_changed > 1
       AND coalesce(min(date) FILTER (NOT changed) > last_changed, true)
       AND max(ratio) FILTER (changed) / min(ratio) FILTER (changed) - 1 <= 0.01 AS rescaled
FROM compared
GROUP BY file_id, ticker
HAVING n_changed > 0
