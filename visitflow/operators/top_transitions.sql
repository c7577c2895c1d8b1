-- DuckDB statement of the query of the same name, over views named like the tables.
WITH pairs AS (
  SELECT session_id, date, action_seq, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_page,
         lead(action_seq) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_seq,
         lead(1) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS has_next
  FROM visit_actions
),
tc AS (
  SELECT page_id AS from_page, next_page AS to_page, count(*) AS transition_count
  FROM pairs WHERE has_next IS NOT NULL GROUP BY page_id, next_page
)
SELECT from_page, to_page, transition_count,
       row_number() OVER (ORDER BY transition_count DESC, from_page, to_page) AS rank
FROM tc ORDER BY rank LIMIT 20
