SELECT ticker,
       floor((epoch(earnings_at) - epoch(TIMESTAMP '2024-06-13 21:30:00')) / 86400)::INT AS days_to,
       'Earnings in ' || days_to || ' days' AS reason
FROM next_earnings
WHERE days_to BETWEEN 0 AND 7
