-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT action_seq, session_id, CASE WHEN (click_category_id IS NOT NULL AND click_category_id <> -1) THEN 'click' WHEN (order_category_ids IS NOT NULL AND order_category_ids <> 'null') THEN 'order' WHEN (pay_category_ids IS NOT NULL AND pay_category_ids <> 'null') THEN 'pay' ELSE 'other' END AS kind FROM visit_actions
