-- DuckDB statement of the query of the same name, over views named like the tables.
WITH o AS (
  SELECT search_keyword,
         lead(click_category_id IS NOT NULL AND click_category_id <> -1)
           OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_click
  FROM visit_actions
), t AS (
  SELECT lower(regexp_replace(trim(search_keyword, ' '), ' {2,}', ' ', 'g')) AS keyword, next_click
  FROM o WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
)
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE next_click) AS followed_by_click,
       CAST(count(*) FILTER (WHERE next_click) AS DOUBLE) / count(*) AS click_rate
FROM t WHERE keyword <> '' GROUP BY keyword
