-- DuckDB statement of the query of the same name, over views named like the tables.
WITH a AS (
  SELECT DISTINCT user_id, CAST(substr(action_time, 1, 10) AS DATE) AS day
  FROM visit_actions WHERE action_time IS NOT NULL AND user_id IS NOT NULL
), firsts AS (
  SELECT user_id, min(day) AS cohort FROM a GROUP BY user_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_day, day - cohort AS day_number, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM a JOIN firsts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, day, cohort_size
