SELECT ticker,
       CASE WHEN status <> 'eligible' THEN status
            WHEN s.date IS NULL THEN 'incomplete'
            WHEN reason IS NOT NULL THEN 'blocked'
            WHEN capped THEN 'capped'
            ELSE coalesce(side, 'ranked') END AS outcome,
       reason,
       (DATE '2024-06-13' - last_date)::INT AS stale_days
FROM ticker_eligibility
LEFT JOIN latest_snapshot s USING (ticker)
LEFT JOIN blocked_tickers USING (ticker)
LEFT JOIN trade_candidates USING (ticker)
