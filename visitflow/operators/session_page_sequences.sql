-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT session_id, list(page_id ORDER BY action_time, action_seq) AS pages, count(*) AS action_count
FROM visit_actions GROUP BY session_id
