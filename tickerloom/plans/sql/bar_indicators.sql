-- Every per-ticker indicator, straight from its definition.
WITH framed AS (
  SELECT series, ticker, date, bar_no, close, volume,
         close / nullif(previous, 0) - 1 AS ret_1d,
         close / nullif(lag(close, 3) OVER w, 0) - 1 AS ret_3d,
         close / nullif(lag(close, 5) OVER w, 0) - 1 AS ret_5d,
         close / nullif(lag(close, 10) OVER w, 0) - 1 AS ret_10d,
         close / nullif(lag(close, 20) OVER w, 0) - 1 AS ret_20d,
         open / nullif(previous, 0) - 1 AS gap,
         lead(date, 5) OVER w AS label_date,
         lead(close, 5) OVER w / nullif(close, 0) - 1 AS forward_return,
         min(close) OVER w20 = max(close) OVER w20 AS flat,
         CASE WHEN bar_no >= 20 THEN if(flat, close, avg(close) OVER w20) END AS middle,
         CASE WHEN bar_no >= 20 THEN if(flat, 0, stddev_pop(close) OVER w20) END AS deviation,
         CASE WHEN bar_no >= 5 THEN max(close) OVER w5 END AS top_5,
         CASE WHEN bar_no >= 20 THEN max(close) OVER w20 END AS top_20,
         CASE WHEN count(volume) OVER w5 = 5 THEN avg(volume) OVER w5 END AS volume_5,
         CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS volume_20,
         CASE WHEN volume IS NOT NULL AND lag(volume, 5) OVER w IS NOT NULL
              THEN sum(if(close < previous, -volume, volume)) OVER w5 END AS obv_slope,
         CASE WHEN count(high + low + volume) OVER w20 = 20
              THEN sum((high + low + close) / 3 * volume) OVER w20
                   / nullif(sum(volume) OVER w20, 0) END AS vwap,
         (high - low) / nullif(close + 1e-10, 0) AS width,
         CASE WHEN count(width) OVER w5 = 5 THEN avg(width) OVER w5 END AS intraday_range,
         (close - low) / nullif(high - low + 1e-10, 0) AS close_in_range
  FROM bar_series
  WINDOW w AS (PARTITION BY series, ticker ORDER BY date),
         w5 AS (w ROWS 4 PRECEDING),
         w20 AS (w ROWS 19 PRECEDING)
), smoothed AS (
  SELECT series, ticker, bar_no,
         max(rsi) FILTER (n = 5) AS rsi_5,
         max(rsi) FILTER (n = 14) AS rsi_14,
         max(atr) FILTER (n = 5) AS atr_5,
         max(atr) FILTER (n = 14) AS atr_14,
         max(atr) FILTER (n = 20) AS atr_20
  FROM wilder_averages
  GROUP BY ALL
)
SELECT *,
       ret_5d - ret_20d AS accel_5v20,
       middle - 2 * deviation AS lower_band,
       middle + 2 * deviation AS upper_band,
       (close - lower_band) / (upper_band - lower_band + 1e-10) AS bb_position,
       close / nullif(top_5, 0) - 1 AS dist_5d_high,
       close / nullif(top_20, 0) - 1 AS dist_20d_high,
       volume_5 / nullif(volume_20, 0) AS vol_ratio_5_20,
       volume / nullif(volume_20, 0) AS vol_spike,
       CASE WHEN vol_ratio_5_20 > -1 THEN ret_5d * ln(1 + vol_ratio_5_20) END AS vol_price_div,
       close / nullif(vwap, 0) - 1 AS vwap_dist,
       atr_14 / nullif(close + 1e-10, 0) AS atr_pct,
       atr_5 / nullif(atr_20 + 1e-10, 0) AS vol_compression,
       abs(ret_1d) > 0.05 AND vol_spike > 3 AS abnormal
FROM framed JOIN smoothed USING (series, ticker, bar_no)
