-- DuckDB statement of the query of the same name, over views named like the tables.
WITH a AS (
  SELECT DISTINCT user_id, CAST(substr(action_time, 1, 10) AS DATE) AS day
  FROM visit_actions WHERE action_time IS NOT NULL
), calendar AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a
), firsts AS (
  SELECT user_id, min(day) AS day FROM a WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT strftime(c.day, '%Y-%m-%d') AS day,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day = c.day) AS active_users,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN c.day - 6 AND c.day) AS active_7d,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN c.day - 29 AND c.day) AS active_30d,
       (SELECT count(*) FROM firsts f WHERE f.day = c.day) AS new_users
FROM calendar c
