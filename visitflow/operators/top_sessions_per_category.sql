-- DuckDB statement of the query of the same name, over views named like the tables.
WITH counts AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM visit_actions WHERE (click_category_id IS NOT NULL AND click_category_id <> -1)
  GROUP BY click_category_id, session_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank
  FROM counts
)
SELECT category_id, session_id, click_count, rank FROM ranked WHERE rank <= 10
