SELECT ticker, row_number() OVER (ORDER BY momentum DESC, ticker) AS rank, date,
       coalesce(u.sector, '?') AS sector, momentum, bounce_score, signal
FROM latest_snapshot
JOIN momentum_scores USING (ticker, date)
JOIN signal_reasons USING (ticker, date)
JOIN universe_load u USING (ticker)
