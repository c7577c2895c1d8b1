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
),
top AS (
  SELECT category_id FROM (
    SELECT category_id, count(*) FILTER (WHERE action = 'click') AS click_count,
       count(*) FILTER (WHERE action = 'order') AS order_count,
       count(*) FILTER (WHERE action = 'pay') AS pay_count
    FROM items GROUP BY category_id
  ) ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
), top_ids AS (
  SELECT DISTINCT CAST(category_id AS BIGINT) AS category_id FROM top
),
counts AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM visit_actions
  WHERE (click_category_id IS NOT NULL AND click_category_id <> -1) AND click_category_id IN (SELECT category_id FROM top_ids)
  GROUP BY click_category_id, session_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank
  FROM counts
), lists AS (
  SELECT category_id,
         list({'rank': rank, 'session_id': session_id, 'click_count': click_count} ORDER BY rank) AS sessions
  FROM ranked WHERE rank <= 10 GROUP BY category_id
)
SELECT t.category_id, coalesce(l.sessions, []) AS sessions
FROM top_ids t LEFT JOIN lists l USING (category_id)
