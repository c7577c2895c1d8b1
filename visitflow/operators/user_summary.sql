-- DuckDB statement of the query of the same name, over views named like the tables.
WITH k AS (
  SELECT *, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                 WHEN order_category_ids IS NOT NULL AND order_category_ids <> 'null' THEN 'order'
                 WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> 'null' THEN 'pay'
                 ELSE 'other' END AS kind
  FROM visit_actions
)
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS actions,
       count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders,
       count(*) FILTER (WHERE kind = 'pay') AS pays,
       min(action_time) AS first_time, max(action_time) AS last_time
FROM k GROUP BY user_id
