-- DuckDB statement of the query of the same name, over views named like the tables.
WITH kinded AS (
  SELECT *, CASE WHEN (click_category_id IS NOT NULL AND click_category_id <> -1) THEN 'click' WHEN (order_category_ids IS NOT NULL AND order_category_ids <> 'null') THEN 'order' WHEN (pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') THEN 'pay' ELSE 'other' END AS kind
  FROM visit_actions
),
items AS (
  SELECT action_seq, action_time, session_id, kind AS action,
         unnest(CASE kind
                  WHEN 'click' THEN CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1
                                         THEN [CAST(click_category_id AS VARCHAR)] ELSE []::VARCHAR[] END
                  WHEN 'order' THEN CASE WHEN (order_category_ids IS NOT NULL AND order_category_ids <> 'null') THEN CASE WHEN regexp_replace(order_category_ids, ',+$', '') = '' AND order_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END ELSE []::VARCHAR[] END
                  ELSE CASE WHEN (pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') THEN CASE WHEN regexp_replace(pay_category_ids, ',+$', '') = '' AND pay_category_ids <> '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(pay_category_ids, ',+$', ''), ',') END ELSE []::VARCHAR[] END
                END) AS category_id
  FROM kinded
  WHERE kind <> 'other'
),
fc AS (
  SELECT session_id, category_id, action_time AS ct, action_seq AS cs FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, category_id ORDER BY action_time, action_seq) AS rn
    FROM items WHERE action = 'click'
  ) WHERE rn = 1
), fo AS (
  SELECT session_id, category_id, ot, os FROM (
    SELECT i.session_id, i.category_id, i.action_time AS ot, i.action_seq AS os,
           row_number() OVER (PARTITION BY i.session_id, i.category_id ORDER BY i.action_time, i.action_seq) AS rn
    FROM items i JOIN fc ON i.session_id = fc.session_id AND i.category_id = fc.category_id
    WHERE i.action = 'order' AND (i.action_time > fc.ct OR (i.action_time = fc.ct AND i.action_seq > fc.cs))
  ) WHERE rn = 1
), fp AS (
  SELECT DISTINCT i.session_id, i.category_id
  FROM items i JOIN fo ON i.session_id = fo.session_id AND i.category_id = fo.category_id
  WHERE i.action = 'pay' AND (i.action_time > fo.ot OR (i.action_time = fo.ot AND i.action_seq > fo.os))
)
SELECT c.category_id, c.n AS click_sessions, coalesce(o.n, 0) AS order_sessions, coalesce(p.n, 0) AS pay_sessions
FROM (SELECT category_id, count(*) AS n FROM fc GROUP BY category_id) c
LEFT JOIN (SELECT category_id, count(*) AS n FROM fo GROUP BY category_id) o USING (category_id)
LEFT JOIN (SELECT category_id, count(*) AS n FROM fp GROUP BY category_id) p USING (category_id)
