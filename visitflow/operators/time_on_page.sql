-- DuckDB statement of the query of the same name, over views named like the tables.
WITH once AS (
  SELECT DISTINCT session_id, action_time, action_seq, page_id FROM visit_actions
  WHERE session_id IS NOT NULL AND action_time IS NOT NULL
), timed AS (
  SELECT page_id, epoch(lead(CAST(action_time AS TIMESTAMP)) OVER w)
                  - epoch(CAST(action_time AS TIMESTAMP)) AS seconds
  FROM once WINDOW w AS (PARTITION BY session_id ORDER BY action_time, action_seq)
)
SELECT page_id, count(*) AS timed_actions, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM timed WHERE seconds IS NOT NULL GROUP BY page_id
