SELECT ticker, date,
       list_filter([
         CASE WHEN vol_spike > 1.5 THEN 'Vol spike' END,
         CASE WHEN rsi_5 < 30 THEN 'RSI oversold' END,
         CASE WHEN rsi_5 > 70 THEN 'RSI overbought' END,
         CASE WHEN vol_compression < 0.7 THEN 'Vol squeeze' END,
         CASE WHEN sector_breadth > 0.7 THEN 'Sector strong' END,
         CASE WHEN sector_breadth < 0.3 THEN 'Sector weak' END,
         CASE WHEN ret_3d > 0.03 THEN 'Strong momentum' END,
         CASE WHEN ret_3d < -0.03 THEN 'Sharp pullback' END,
         CASE WHEN bb_position < 0.1 THEN 'Near BB low' END,
         CASE WHEN bounce_score > 0.6 THEN 'Oversold bounce' END
       ], lambda tag: tag IS NOT NULL) AS matched,
       if(len(matched) = 0, ['Mixed signals'], matched) AS tags
FROM feature_table
