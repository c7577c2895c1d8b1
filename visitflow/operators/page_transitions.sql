-- DuckDB statement of the query of the same name, over views named like the tables.
WITH pairs AS (
  SELECT session_id, date, action_seq, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_page,
         lead(action_seq) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_seq,
         lead(1) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS has_next
  FROM visit_actions
)
SELECT session_id, action_seq AS from_seq, page_id AS from_page, next_seq AS to_seq, next_page AS to_page
FROM pairs WHERE has_next IS NOT NULL
