-- DuckDB statement of the query of the same name, over views named like the tables.
SELECT * FROM visit_actions WHERE page_id IN (1, 2, 3, 4, 5, 6)
