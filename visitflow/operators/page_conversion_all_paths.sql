-- DuckDB statement of the query of the same name, over views named like the tables.
WITH pairs AS (
  SELECT session_id, date, action_seq, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_page,
         lead(action_seq) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS next_seq,
         lead(1) OVER (PARTITION BY session_id ORDER BY action_time, action_seq) AS has_next
  FROM visit_actions
),
tokens AS (
  SELECT path_id, string_split(regexp_replace(path, ',+$', ''), ',') AS t
  FROM page_paths WHERE path IS NOT NULL
), steps AS (
  SELECT path_id, t[i] AS a, t[i + 1] AS b
  FROM tokens, range(1, len(t)) AS r(i)
), edges AS (
  SELECT DISTINCT path_id, TRY_CAST(a AS BIGINT) AS from_page, TRY_CAST(b AS BIGINT) AS to_page
  FROM steps
  WHERE CAST(TRY_CAST(a AS BIGINT) AS VARCHAR) = a AND CAST(TRY_CAST(b AS BIGINT) AS VARCHAR) = b
),
pc AS (SELECT page_id, count(*) AS page_count FROM visit_actions GROUP BY page_id),
tc AS (
  SELECT page_id AS from_page, next_page AS to_page, count(*) AS transition_count
  FROM pairs WHERE has_next IS NOT NULL GROUP BY page_id, next_page
)
SELECT e.path_id, tc.from_page, tc.to_page, concat(tc.from_page, '->', tc.to_page) AS flow,
       tc.transition_count, pc.page_count,
       CAST(tc.transition_count AS DOUBLE) / pc.page_count AS rate,
       regexp_replace(printf('%.2f', CAST(tc.transition_count AS DOUBLE) / pc.page_count * 100), '^0', '') || '%' AS rate_pct
FROM edges e JOIN tc ON tc.from_page = e.from_page AND tc.to_page = e.to_page
JOIN pc ON pc.page_id = tc.from_page
