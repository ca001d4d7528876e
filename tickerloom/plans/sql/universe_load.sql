SELECT replace(symbol, '.', '-') AS ticker,
       last(sector ORDER BY ord) AS sector,
       min(ord) AS ord,
       count(*) AS listings
FROM constituents
WHERE symbol IS NOT NULL
GROUP BY 1
