-- DuckDB statement of the query of the same name, over views named like the tables.
WITH counts AS (
  SELECT click_category_id AS category_id, click_product_id AS product_id, count(*) AS click_count
  FROM visit_actions
  WHERE (click_category_id IS NOT NULL AND click_category_id <> -1) AND click_product_id IS NOT NULL AND click_product_id <> -1
  GROUP BY click_category_id, click_product_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, product_id) AS rank
  FROM counts
)
SELECT category_id, product_id, click_count, rank FROM r WHERE rank <= 5
