WITH scored AS (
  SELECT ticker, 0.55 * model_score + 0.25 * momentum + 0.20 * bounce_score AS score,
         model_score, momentum, bounce_score, coalesce(u.sector, '?') AS sector, signal,
         ret_3d, ret_20d, rsi_5, vol_spike, sentiment_score
  FROM latest_snapshot
  JOIN model_outputs USING (ticker, date)
  JOIN momentum_scores USING (ticker, date)
  JOIN signal_reasons USING (ticker, date)
  JOIN universe_load u USING (ticker)
  ANTI JOIN blocked_tickers USING (ticker)
  WHERE purpose = 'today'
)
SELECT *, (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER () AS cross_rank
FROM scored
WINDOW w AS (ORDER BY score)
