-- DuckDB statement of the query of the same name, over views named like the tables.
WITH o AS (
  SELECT session_id, page_id,
         row_number() OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS rn_first,
         row_number() OVER (PARTITION BY session_id ORDER BY action_time DESC, action_seq DESC) AS rn_last
  FROM visit_actions
), pc AS (SELECT page_id, count(*) AS action_count FROM visit_actions GROUP BY page_id),
en AS (SELECT page_id, count(*) AS entries FROM o WHERE rn_first = 1 GROUP BY page_id),
ex AS (SELECT page_id, count(*) AS exits FROM o WHERE rn_last = 1 GROUP BY page_id)
SELECT pc.page_id, pc.action_count, coalesce(en.entries, 0) AS entries, coalesce(ex.exits, 0) AS exits,
       CAST(coalesce(ex.exits, 0) AS DOUBLE) / pc.action_count AS exit_rate
FROM pc LEFT JOIN en USING (page_id) LEFT JOIN ex USING (page_id)
