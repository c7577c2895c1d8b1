-- DuckDB statement of the query of the same name, over views named like the tables.
WITH t AS (
  SELECT lower(regexp_replace(trim(search_keyword, ' '), ' {2,}', ' ', 'g')) AS keyword
  FROM visit_actions
  WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
), c AS (SELECT keyword, count(*) AS search_count FROM t WHERE keyword <> '' GROUP BY keyword)
SELECT keyword, search_count, row_number() OVER (ORDER BY search_count DESC, keyword) AS rank
FROM c ORDER BY rank LIMIT 20
