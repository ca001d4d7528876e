SELECT ticker, published_at::DATE AS date,
       count(*) AS n_headlines, sum(good)::BIGINT AS positive, sum(bad)::BIGINT AS negative,
       (positive - negative) / (positive + negative + 1) AS sentiment_score
FROM headline_keywords
WHERE published_at IS NOT NULL
GROUP BY 1, 2
