-- DuckDB statement of the query of the same name, over views named like the tables.
WITH s AS (
  SELECT session_id, action_time, page_id,
         row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS step
  FROM visit_actions
), w AS (
  SELECT session_id, step, action_time,
         list(page_id) OVER (PARTITION BY session_id ORDER BY step ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS nxt
  FROM s
)
SELECT session_id, count(*) AS completions, min(action_time) AS first_time
FROM w WHERE nxt = [1, 2, 3, 4, 5, 6, 7]::BIGINT[]
GROUP BY session_id
