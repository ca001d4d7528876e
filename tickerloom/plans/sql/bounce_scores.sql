SELECT ticker, date,
       (if(rsi_5 < 25, 30, 0) + if(ret_20d < -0.15, 20, 0) + if(vol_spike > 2, 15, 0)
        + if(close_in_range > 0.5, 20, 0) + if(sector_breadth > 0.5, 15, 0)) / 100 AS bounce_score
FROM eligible_indicators JOIN sector_strength USING (date, sector)
