-- First visit rule broken by each visit row, resends included.
WITH x AS (SELECT id, CASE
    WHEN NOT regexp_matches(id, 'H\d{4}') THEN ['id_format', id]
    WHEN mechanic_name IS NULL OR mechanic_name NOT IN (SELECT name FROM employees WHERE name IS NOT NULL) THEN ['unknown_mechanic', mechanic_name]
  END AS v FROM service_history)
SELECT 'service_history' AS table_name, [id] AS row_key, v[1] AS rule, v[2] AS value FROM x WHERE v IS NOT NULL
