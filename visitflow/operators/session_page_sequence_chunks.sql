-- DuckDB statement of the query of the same name, over views named like the tables.
WITH s AS (
  SELECT session_id, page_id,
         row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS step
  FROM visit_actions
)
SELECT session_id, ((step - 1) // 1000) * 1000 + 1 AS first_step, list(page_id ORDER BY step) AS pages
FROM s GROUP BY session_id, (step - 1) // 1000
