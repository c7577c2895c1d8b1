-- DuckDB statement of the query of the same name, over views named like the tables.
WITH c AS (
  SELECT click_category_id AS category_id FROM visit_actions WHERE (click_category_id IS NOT NULL AND click_category_id <> -1)
  GROUP BY click_category_id ORDER BY count(*) DESC, click_category_id LIMIT 1
), counts AS (
  SELECT session_id, count(*) AS click_count FROM visit_actions
  WHERE (click_category_id IS NOT NULL AND click_category_id <> -1) AND click_category_id = (SELECT category_id FROM c)
  GROUP BY session_id
)
SELECT session_id, click_count,
       row_number() OVER (ORDER BY click_count DESC, session_id) AS rank
FROM counts ORDER BY rank LIMIT 10
