SELECT *
FROM complete_features
SEMI JOIN (SELECT ticker, max(date) AS date FROM feature_table GROUP BY ticker) USING (ticker, date)
