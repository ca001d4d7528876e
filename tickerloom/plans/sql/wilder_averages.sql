-- Relative strength and average true range of every bar, for each period n.
WITH RECURSIVE bars AS MATERIALIZED (
  SELECT *, avg(true_range) OVER (PARTITION BY series, ticker ORDER BY date) AS mean_so_far
  FROM bar_series
), walk AS (
  SELECT series, ticker, bar_no, unnest([5, 14, 20]) AS n,
         0::DOUBLE AS gain, 0::DOUBLE AS loss, 0::DOUBLE AS atr
  FROM bars
  WHERE bar_no = 1
  UNION ALL
  SELECT b.series, b.ticker, b.bar_no, n,
         (1 - 1 / n) * gain + greatest(close - previous, 0) / n,
         (1 - 1 / n) * loss + greatest(previous - close, 0) / n,
         CASE WHEN b.bar_no < n THEN 0
              WHEN b.bar_no = n THEN mean_so_far
              ELSE (atr * (n - 1) + true_range) / n END
  FROM walk w
  JOIN bars b ON b.series = w.series AND b.ticker = w.ticker AND b.bar_no = w.bar_no + 1
)
SELECT series, ticker, bar_no, n, atr,
       CASE WHEN bar_no < n THEN NULL
            WHEN loss = 0 THEN 100
            ELSE 100 - 100 / (1 + gain / loss) END AS rsi
FROM walk
