-- DuckDB statement of the query of the same name, over views named like the tables.
WITH e AS (
  SELECT session_id, action_seq, action_time,
         max(action_time) OVER (PARTITION BY session_id ORDER BY action_seq
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_time
  FROM visit_actions
)
SELECT DISTINCT session_id, action_seq, action_time, max_earlier_time
FROM e WHERE max_earlier_time > action_time
