SELECT ticker, ord, if(m.reason IS NULL, 'earnings', 'move') AS guard,
       coalesce(m.reason, e.reason) AS reason
FROM latest_snapshot
JOIN universe_load USING (ticker)
LEFT JOIN abnormal_moves m USING (ticker)
LEFT JOIN earnings_proximity e USING (ticker)
WHERE m.reason IS NOT NULL OR e.reason IS NOT NULL
