-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT action_count, count(*) AS session_count
FROM (SELECT session_id, count(*) AS action_count FROM visit_actions GROUP BY session_id)
GROUP BY action_count
