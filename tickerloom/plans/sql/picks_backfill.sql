WITH sided AS (
  SELECT *,
         CASE WHEN cross_rank >= 0.90 AND (score > 0.60 OR bounce_score > 0.6) THEN 'buy'
              WHEN cross_rank <= 0.10 AND score < 0.25 AND ret_20d > -0.10 AND bounce_score <= 0.4
              THEN 'short' END AS side,
         CASE WHEN if(side = 'buy', score > 0.65, score < 0.35) THEN 'HIGH'
              WHEN if(side = 'buy', score > 0.55, score < 0.45) THEN 'MED'
              ELSE 'LOW' END AS confidence
  FROM rankings_backfill JOIN regime_by_date USING (date)
)
SELECT date, side,
       (row_number() OVER (PARTITION BY date, side
                           ORDER BY if(side = 'buy', -score, score), ticker))::INT AS rank,
       ticker, score, confidence, regime_name
FROM sided
WHERE side IS NOT NULL
QUALIFY rank <= if(side = 'short' AND regime_name = 'volatile_down', 3, 5)
