-- Every tree walked for every complete bar ('past'), and for the latest bars under the run's
-- regime ('today'). A tree has at most five levels.
WITH inputs AS (
  SELECT purpose, ticker, date,
         list_value(*COLUMNS(* EXCLUDE (purpose, ticker, date, sector))) AS x
  FROM (
    SELECT 'past' AS purpose, * FROM complete_features
    UNION ALL
    SELECT 'today', * REPLACE ((SELECT regime FROM market_regime) AS regime) FROM latest_snapshot
  )
), leaves AS (
  SELECT purpose, ticker, date, class_no,
         leaf_value[-list_reduce([0, 1, 2, 3, 4, 5], lambda node, depth:
           CASE WHEN node < 0 THEN node
                WHEN x[split_feature[node + 1] + 1] <= threshold[node + 1] THEN left_child[node + 1]
                ELSE right_child[node + 1] END)] AS leaf
  FROM inputs, model_trees
), weights AS (
  SELECT purpose, ticker, date,
         [exp(sum(if(class_no = 0, leaf, 0))), exp(sum(if(class_no = 1, leaf, 0))),
          exp(sum(if(class_no = 2, leaf, 0))), exp(sum(if(class_no = 3, leaf, 0))),
          exp(sum(if(class_no = 4, leaf, 0)))] AS e
  FROM leaves
  GROUP BY purpose, ticker, date
)
SELECT purpose, ticker, date,
       e[1] / list_sum(e) AS p0, e[2] / list_sum(e) AS p1, e[3] / list_sum(e) AS p2,
       e[4] / list_sum(e) AS p3, e[5] / list_sum(e) AS p4,
       list_position(e, list_max(e)) - 1 AS prediction,
       (p1 + 2 * p2 + 3 * p3 + 4 * p4) / 4 AS model_score
FROM weights
