SELECT ticker,
       count(*) AS n_headlines, sum(good)::BIGINT AS positive, sum(bad)::BIGINT AS negative,
       (positive - negative) / (positive + negative + 1) AS sentiment_score
FROM headline_keywords
GROUP BY ticker
