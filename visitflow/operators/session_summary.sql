-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT session_id, min(user_id) AS user_id, min(action_time) AS first_time,
       max(action_time) AS last_time, count(*) AS action_count,
       count(DISTINCT page_id) AS page_count,
       count(*) FILTER (WHERE (click_category_id IS NOT NULL AND click_category_id <> -1)) AS click_count
FROM visit_actions GROUP BY session_id
