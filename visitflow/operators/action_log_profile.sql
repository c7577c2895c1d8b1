-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT column_name, rows, nulls, markers, rows - nulls - markers AS present
FROM (
  SELECT 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls, CAST(0 AS BIGINT) AS markers FROM visit_actions
  UNION ALL SELECT 'user_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS markers FROM visit_actions
  UNION ALL SELECT 'session_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS markers FROM visit_actions
  UNION ALL SELECT 'page_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE page_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS markers FROM visit_actions
  UNION ALL SELECT 'action_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE action_time IS NULL) AS nulls, CAST(0 AS BIGINT) AS markers FROM visit_actions
  UNION ALL SELECT 'search_keyword' AS column_name, count(*) AS rows, count(*) FILTER (WHERE search_keyword IS NULL) AS nulls, count(*) FILTER (WHERE search_keyword = 'null') AS markers FROM visit_actions
  UNION ALL SELECT 'click_category_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE click_category_id IS NULL) AS nulls, count(*) FILTER (WHERE click_category_id = -1) AS markers FROM visit_actions
  UNION ALL SELECT 'click_product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE click_product_id IS NULL) AS nulls, count(*) FILTER (WHERE click_product_id = -1) AS markers FROM visit_actions
  UNION ALL SELECT 'order_category_ids' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_category_ids IS NULL) AS nulls, count(*) FILTER (WHERE order_category_ids = 'null') AS markers FROM visit_actions
  UNION ALL SELECT 'order_product_ids' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_product_ids IS NULL) AS nulls, count(*) FILTER (WHERE order_product_ids = 'null') AS markers FROM visit_actions
  UNION ALL SELECT 'pay_category_ids' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pay_category_ids IS NULL) AS nulls, count(*) FILTER (WHERE pay_category_ids = 'null') AS markers FROM visit_actions
  UNION ALL SELECT 'pay_product_ids' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pay_product_ids IS NULL) AS nulls, count(*) FILTER (WHERE pay_product_ids = 'null') AS markers FROM visit_actions
  UNION ALL SELECT 'city_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS markers FROM visit_actions
  UNION ALL SELECT 'action_seq' AS column_name, count(*) AS rows, count(*) FILTER (WHERE action_seq IS NULL) AS nulls, CAST(0 AS BIGINT) AS markers FROM visit_actions
)
