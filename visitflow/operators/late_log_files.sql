-- DuckDB statement of the query of the same name, over views named like the tables.
WITH f AS (
  SELECT source_file, min(collector) AS collector, min(opened_at) AS opened_at,
         min(landed_at) AS first_landed_at, count(*) AS announcements
  FROM log_files GROUP BY source_file
)
SELECT a.source_file, a.collector, a.opened_at, a.first_landed_at, a.announcements
FROM f a
WHERE EXISTS (SELECT 1 FROM f b WHERE b.collector = a.collector AND b.opened_at > a.opened_at
                                  AND b.first_landed_at < a.first_landed_at)
