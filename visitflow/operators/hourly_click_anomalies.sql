-- DuckDB statement of the query of the same name, over views named like the tables.
WITH counted AS (
  SELECT date_trunc('hour', CAST(action_time AS TIMESTAMP)) AS h, count(DISTINCT action_seq) AS n
  FROM visit_actions WHERE (click_category_id IS NOT NULL AND click_category_id <> -1) GROUP BY h
), hours AS (
  SELECT h, coalesce(n, 0) AS clicks
  FROM (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM counted) LEFT JOIN counted USING (h)
), usual AS (
  SELECT a.h, a.clicks, median(b.clicks) AS usual_clicks
  FROM hours a JOIN hours b ON a.h <> b.h AND dayofweek(a.h) = dayofweek(b.h) AND hour(a.h) = hour(b.h)
  GROUP BY a.h, a.clicks
), spreads AS (
  SELECT hour(h) AS of_day, greatest(median(abs(clicks - usual_clicks)), 1.0) AS spread FROM usual GROUP BY of_day
)
SELECT strftime(h, '%Y-%m-%d %H') AS hour, clicks, usual_clicks, spread
FROM usual JOIN spreads ON hour(h) = of_day WHERE abs(clicks - usual_clicks) > 6 * spread
