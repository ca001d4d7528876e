SELECT ticker, date, sector, quintile, prediction
FROM chronological_split
JOIN saved_model_predictions USING (ticker, date)
JOIN eligible_bars USING (ticker, date)
WHERE subset = 'validation'
