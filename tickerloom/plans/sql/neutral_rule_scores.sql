WITH scored AS (
  SELECT *,
         0.3 * ret_3d + 0.2 * if(vol_spike > 3, 3, vol_spike) / 3 + 0.2 * (100 - rsi_5) / 100
         + 0.15 AS momentum,
         (if(rsi_5 < 25, 30, 0) + if(ret_20d < -0.15, 20, 0) + if(vol_spike > 2, 15, 0)
          + if(close_in_range > 0.5, 20, 0)) / 100 AS bounce_score,
         list_filter([
           CASE WHEN vol_spike > 1.5 THEN 'Vol spike' END,
           CASE WHEN rsi_5 < 30 THEN 'RSI oversold' END,
           CASE WHEN rsi_5 > 70 THEN 'RSI overbought' END,
           CASE WHEN vol_compression < 0.7 THEN 'Vol squeeze' END,
           CASE WHEN ret_3d > 0.03 THEN 'Strong momentum' END,
           CASE WHEN ret_3d < -0.03 THEN 'Sharp pullback' END,
           CASE WHEN bb_position < 0.1 THEN 'Near BB low' END,
           CASE WHEN bounce_score > 0.6 THEN 'Oversold bounce' END
         ], lambda tag: tag IS NOT NULL) AS tags
  FROM technical_features
)
SELECT ticker, date, momentum, bounce_score,
       if(len(tags) = 0, 'Mixed signals', array_to_string(tags[1:3], ' + ')) AS signal
FROM scored
