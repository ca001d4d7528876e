SELECT ticker, date,
       0.3 * ret_3d + 0.2 * if(vol_spike > 3, 3, vol_spike) / 3 + 0.2 * (100 - rsi_5) / 100
       + 0.15 * sector_breadth + 0.15 * rank_in_sector AS momentum
FROM feature_table
