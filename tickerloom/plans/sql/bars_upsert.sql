WITH incoming AS (
  SELECT p.*, f.fetched_at
  FROM panel_to_long p
  JOIN panel_quarantine q USING (file_id, ticker)
  JOIN panel_files f USING (file_id)
  WHERE q.status = 'accepted'
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, file_id DESC) = 1
), taken AS (
  SELECT i.ticker, i.date, i.open, i.high, i.low, i.close, i.volume,
         CASE WHEN s.bar_id IS NULL THEN 'inserted' ELSE 'updated' END AS action, i.file_id
  FROM incoming i
  LEFT JOIN winning_deliveries s USING (ticker, date)
  WHERE s.bar_id IS NULL OR i.fetched_at > s.fetched_at
)
SELECT * FROM taken
UNION ALL
SELECT ticker, date, open, high, low, close, volume, 'kept', NULL
FROM current_bars ANTI JOIN taken USING (ticker, date)
