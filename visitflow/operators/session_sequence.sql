-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT session_id,
       row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS step,
       action_seq, page_id, action_time
FROM visit_actions
