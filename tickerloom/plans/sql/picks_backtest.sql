WITH bars AS (
  SELECT ticker, date, close, row_number() OVER w AS no, close - lag(close) OVER w AS move
  FROM eligible_bars
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
), opened AS (
  SELECT ticker, date, side, close, no
  FROM picks_backfill JOIN bars USING (ticker, date)
  WHERE close <> 0
), held AS (
  SELECT b.date, side, b.move / o.close AS gain
  FROM opened o JOIN bars b ON b.ticker = o.ticker AND b.no BETWEEN o.no + 1 AND o.no + 5
), days AS (
  SELECT d.date,
         (SELECT count(*) FROM opened WHERE opened.date = d.date) AS n_opened,
         count(*) FILTER (side = 'buy') AS n_long,
         count(*) FILTER (side = 'short') AS n_short,
         coalesce(sum(gain) FILTER (side = 'buy'), 0) AS long_profit,
         coalesce(-sum(gain) FILTER (side = 'short'), 0) AS short_profit
  FROM (SELECT DISTINCT date FROM bars) d LEFT JOIN held ON held.date = d.date
  GROUP BY d.date
), totals AS (
  SELECT *, sum(long_profit + short_profit) OVER (ORDER BY date) AS total_profit FROM days
)
SELECT *, greatest(max(total_profit) OVER (ORDER BY date), 0) - total_profit AS drawdown
FROM totals
