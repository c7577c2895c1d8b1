-- DuckDB statement of the query of the same name, over views named like the tables.
WITH kinded AS (
  SELECT *, CASE WHEN (click_category_id IS NOT NULL AND click_category_id <> -1) THEN 'click' WHEN (order_category_ids IS NOT NULL AND order_category_ids <> 'null') THEN 'order' WHEN (pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') THEN 'pay' ELSE 'other' END AS kind
  FROM visit_actions
),
items AS (
  SELECT DISTINCT action_seq, action_time, user_id, session_id, page_id, kind AS action,
         unnest(CASE kind
                  WHEN 'click' THEN CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1
                                         THEN [CAST(click_category_id AS VARCHAR)] ELSE []::VARCHAR[] END
                  WHEN 'order' THEN CASE WHEN (order_category_ids IS NOT NULL AND order_category_ids <> 'null') THEN CASE WHEN regexp_replace(order_category_ids, ',+$', '') = '' AND order_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END ELSE []::VARCHAR[] END
                  ELSE CASE WHEN (pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') THEN CASE WHEN regexp_replace(pay_category_ids, ',+$', '') = '' AND pay_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END ELSE []::VARCHAR[] END
                END) AS category_id
  FROM kinded
  WHERE kind <> 'other'
),
ranked AS (
  SELECT o.action_seq AS order_seq, o.category_id, o.user_id, c.action_seq AS click_seq,
         c.session_id AS click_session_id, c.page_id AS click_page_id,
         row_number() OVER (PARTITION BY o.action_seq, o.category_id
                            ORDER BY c.action_time DESC NULLS LAST, c.action_seq DESC) AS rn
  FROM items o LEFT JOIN items c
    ON c.action = 'click' AND c.user_id = o.user_id AND c.category_id = o.category_id
   AND (c.action_time, c.action_seq) < (o.action_time, o.action_seq)
   AND CAST(c.action_time AS TIMESTAMP) >= CAST(o.action_time AS TIMESTAMP) - INTERVAL 7 DAY
  WHERE o.action = 'order'
)
SELECT order_seq, category_id, user_id, click_seq, click_session_id, click_page_id FROM ranked WHERE rn = 1
