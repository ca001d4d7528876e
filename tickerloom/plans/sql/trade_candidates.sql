WITH sided AS (
  SELECT *,
         CASE WHEN cross_rank >= 0.90 AND (score > 0.60 OR bounce_score > 0.6) THEN 'buy'
              WHEN cross_rank <= 0.10 AND score < 0.25 AND ret_20d > -0.10 AND bounce_score <= 0.4
              THEN 'short' END AS side,
         CASE WHEN if(side = 'buy', score > 0.65, score < 0.35) THEN 'HIGH'
              WHEN if(side = 'buy', score > 0.55, score < 0.45) THEN 'MED'
              ELSE 'LOW' END AS confidence
  FROM score_with_saved_model
)
SELECT ticker, side, score, cross_rank, confidence,
       side = 'short'
       AND (SELECT regime_name FROM market_regime) = 'volatile_down'
       AND row_number() OVER (PARTITION BY side ORDER BY score, ticker) > 3 AS capped
FROM sided
WHERE side IS NOT NULL
