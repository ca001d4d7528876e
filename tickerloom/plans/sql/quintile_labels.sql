WITH positions AS (
  SELECT date, sorted, unnest([0e0, 2e-1, 4e-1, 6.000000000000001e-1, 8e-1, 1e0])
                       * (len(sorted) - 1) AS place
  FROM (SELECT date, list(forward_return ORDER BY forward_return) AS sorted
        FROM eligible_indicators
        WHERE forward_return IS NOT NULL
        GROUP BY date)
), bounds AS (
  SELECT date, place - floor(place) AS weight,
         sorted[floor(place)::INT + 1] AS below, sorted[ceil(place)::INT + 1] AS above
  FROM positions
), cuts AS (
  SELECT date, list(DISTINCT below + (above - below) * weight) AS edges FROM bounds GROUP BY date
)
SELECT ticker, date, label_date, forward_return,
       CASE WHEN forward_return IS NOT NULL AND len(edges) > 1
            THEN greatest(len(list_filter(edges, lambda e: e < forward_return)) - 1, 0)::INT
       END AS quintile
FROM eligible_indicators LEFT JOIN cuts USING (date)
