-- First part rule broken by each part row.
WITH x AS (SELECT id, CASE
    WHEN NOT regexp_matches(id, 'P\d{4}') THEN ['id_format', id]
    WHEN price < 0 THEN ['negative_price', CAST(price AS VARCHAR)]
    WHEN warranty < 0 THEN ['negative_warranty', CAST(warranty AS VARCHAR)]
  END AS v FROM parts)
SELECT 'parts' AS table_name, [id] AS row_key, v[1] AS rule, v[2] AS value FROM x WHERE v IS NOT NULL
