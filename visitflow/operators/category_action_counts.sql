-- DuckDB statement of the query of the same name, over views named like the tables.
WITH kinded AS (
  SELECT *, CASE WHEN (click_category_id IS NOT NULL AND click_category_id <> -1) THEN 'click' WHEN (order_category_ids IS NOT NULL AND order_category_ids <> 'null') THEN 'order' WHEN (pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') THEN 'pay' ELSE 'other' END AS kind
  FROM visit_actions
),
items AS (
  SELECT action_seq, session_id, date, city_id, kind AS action,
         unnest(CASE kind
                  WHEN 'click' THEN CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1
                                         THEN [CAST(click_category_id AS VARCHAR)] ELSE []::VARCHAR[] END
                  WHEN 'order' THEN CASE WHEN (order_category_ids IS NOT NULL AND order_category_ids <> 'null') THEN CASE WHEN regexp_replace(order_category_ids, ',+$', '') = '' AND order_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END ELSE []::VARCHAR[] END
                  ELSE CASE WHEN (pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') THEN CASE WHEN regexp_replace(pay_category_ids, ',+$', '') = '' AND pay_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END ELSE []::VARCHAR[] END
                END) AS category_id
  FROM kinded
  WHERE kind <> 'other'
)
SELECT category_id, action, count(*) AS action_count
FROM items GROUP BY category_id, action
