-- DuckDB statement of the query of the same name, over views named like the tables.
WITH pairs AS (
  SELECT session_id, action_seq AS from_seq, page_id AS from_page,
         lead(action_seq) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS to_seq,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS to_page,
         lead(1) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS has_next
  FROM visit_actions
)
SELECT session_id, from_seq, from_page, to_seq, to_page FROM pairs
WHERE has_next IS NOT NULL AND (from_page, to_page) IN ((1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7))
