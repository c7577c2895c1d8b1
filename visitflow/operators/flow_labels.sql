-- DuckDB statement of the query of the same name, over views named like the tables.
WITH pairs AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_page,
         lead(1) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS has_next
  FROM visit_actions
)
SELECT page_id AS from_page, next_page AS to_page, count(*) AS transition_count,
       concat(page_id, '->', next_page) AS flow
FROM pairs WHERE has_next IS NOT NULL GROUP BY page_id, next_page
