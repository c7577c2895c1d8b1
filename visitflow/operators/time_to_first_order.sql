-- DuckDB statement of the query of the same name, over views named like the tables.
WITH users AS (
  SELECT user_id, min(CAST(action_time[:10] AS DATE)) AS joined,
         min(CAST(action_time[:10] AS DATE)) FILTER (
           WHERE NOT coalesce((click_category_id IS NOT NULL AND click_category_id <> -1), false) AND (order_category_ids IS NOT NULL AND order_category_ids <> 'null')) AS ordered
  FROM visit_actions GROUP BY user_id
), waits AS (
  SELECT date_diff('day', joined, coalesce(ordered, (SELECT max(CAST(action_time[:10] AS DATE)) FROM visit_actions))) AS wait,
         ordered IS NOT NULL AS done
  FROM users
), days AS (
  SELECT d AS day_number, (SELECT count(*) FROM waits WHERE wait >= d) AS at_risk,
         (SELECT count(*) FROM waits WHERE wait = d AND done) AS first_orders
  FROM (SELECT unnest(range((SELECT max(wait) + 1 FROM waits))) AS d)
)
SELECT day_number, at_risk, first_orders,
       1 - product(1 - first_orders / at_risk) OVER (ORDER BY day_number) AS ordered_share
FROM days
