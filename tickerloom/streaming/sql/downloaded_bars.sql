SELECT ticker, date, open, high, low, close, volume, file_id
FROM panel_to_long
JOIN panel_quarantine USING (file_id, ticker)
JOIN panel_files USING (file_id)
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, file_id DESC) = 1
