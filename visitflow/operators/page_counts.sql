-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT page_id, count(*) AS action_count FROM visit_actions GROUP BY page_id
