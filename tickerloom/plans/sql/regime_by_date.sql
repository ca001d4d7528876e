SELECT d.date, coalesce(r.regime_name, 'choppy') AS regime_name
FROM market_return d
ASOF LEFT JOIN (SELECT * FROM regime_history WHERE ticker = 'SPY') r ON d.date >= r.date
