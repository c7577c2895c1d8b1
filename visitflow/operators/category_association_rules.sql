-- DuckDB statement of the query of the same name, over views named like the tables.
WITH RECURSIVE orders AS (
  SELECT DISTINCT action_seq,
         CASE WHEN regexp_replace(order_category_ids, ',+$', '') = '' AND order_category_ids <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(order_category_ids, ',+$', ''), ',') END AS list
  FROM visit_actions
  WHERE (click_category_id IS NULL OR click_category_id = -1)
    AND order_category_ids IS NOT NULL AND order_category_ids <> 'null'
), held AS (
  SELECT DISTINCT action_seq, unnest(list) AS item FROM orders
), subsets AS (  -- every set of an order's items, in ascending order
  SELECT action_seq, [item] AS items, item AS last FROM held
  UNION ALL
  SELECT s.action_seq, list_append(s.items, h.item), h.item
  FROM subsets s JOIN held h ON h.action_seq = s.action_seq AND h.item > s.last
), sets AS (
  SELECT items, count(*) AS n FROM subsets GROUP BY items
), total AS (
  SELECT count(*) AS orders FROM orders
), rules AS (
  SELECT items, n, orders, unnest(items) AS consequent
  FROM sets, total WHERE n * 1000 >= orders AND len(items) > 1
)
SELECT array_to_string(a.items, ',') AS antecedent, r.consequent, r.n AS order_count,
       r.n / r.orders AS support, r.n / a.n AS confidence,
       (r.n / a.n) / (c.n / r.orders) AS lift
FROM rules r
JOIN sets a ON a.items = list_filter(r.items, lambda x: x <> r.consequent)
JOIN sets c ON c.items = [r.consequent]
