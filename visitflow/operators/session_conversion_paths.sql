-- DuckDB statement of the query of the same name, over views named like the tables.
WITH walks AS (
  SELECT concat_ws('->', page_id, lead(page_id, 1) OVER w, lead(page_id, 2) OVER w) AS path,
         lead(CASE WHEN (click_category_id IS NULL OR click_category_id = -1)
                    AND order_category_ids IS NOT NULL AND order_category_ids <> 'null'
                   THEN 1 ELSE 0 END, 2) OVER w AS ordered
  FROM visit_actions WHERE session_id IS NOT NULL AND action_time IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_seq)
), paths AS (
  SELECT path, CAST(sum(ordered) AS BIGINT) AS order_count, count(*) AS path_count
  FROM walks WHERE ordered IS NOT NULL GROUP BY path
)
SELECT path, order_count, path_count, order_count / path_count AS order_rate,
       row_number() OVER (ORDER BY order_count DESC, path) AS rank
FROM paths WHERE order_count > 0 ORDER BY rank LIMIT 20
