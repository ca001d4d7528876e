SELECT b.ticker, b.date,
       count(*) AS n_headlines, sum(good)::BIGINT AS positive, sum(bad)::BIGINT AS negative,
       (positive - negative) / (positive + negative + 1) AS sentiment_score,
       b.forward_return
FROM headline_keywords h
ASOF JOIN (SELECT *, date + TIME '21:30:00' AS run_at FROM forward_returns) b
  ON h.ticker = b.ticker AND h.received_at <= b.run_at
GROUP BY b.ticker, b.date, b.forward_return
