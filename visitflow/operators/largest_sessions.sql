-- DuckDB statement of the query of the same name, over views named like the tables.
WITH s AS (
  SELECT session_id, min(user_id) AS user_id, count(*) AS action_count,
         count(DISTINCT page_id) AS distinct_pages
  FROM visit_actions GROUP BY session_id
)
SELECT session_id, user_id, action_count, distinct_pages,
       row_number() OVER (ORDER BY action_count DESC, session_id) AS rank
FROM s ORDER BY rank LIMIT 20
