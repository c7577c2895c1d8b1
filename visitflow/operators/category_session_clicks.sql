-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM visit_actions WHERE (click_category_id IS NOT NULL AND click_category_id <> -1)
GROUP BY click_category_id, session_id
