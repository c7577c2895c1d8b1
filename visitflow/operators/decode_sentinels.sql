-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT date, user_id, session_id, page_id, action_time,
       nullif(search_keyword, 'null') AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id,
       nullif(click_product_id, -1) AS click_product_id,
       nullif(order_category_ids, 'null') AS order_category_ids,
       nullif(order_product_ids, 'null') AS order_product_ids,
       nullif(pay_category_ids, 'null') AS pay_category_ids,
       nullif(pay_product_ids, 'null') AS pay_product_ids,
       city_id, action_seq
FROM visit_actions
