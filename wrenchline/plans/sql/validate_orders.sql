-- First order rule broken by each part order.
WITH x AS (SELECT id, CASE
    WHEN NOT regexp_matches(id, 'O\d{4}') THEN ['id_format', id]
    WHEN NOT EXISTS (SELECT 1 FROM parts p WHERE p.maker = o.maker AND p.name = o.part) THEN ['unknown_part', coalesce(maker, '') || '|' || coalesce(part, '')]
    WHEN quantity < 1 THEN ['quantity', CAST(quantity AS VARCHAR)]
  END AS v FROM part_orders o)
SELECT 'part_orders' AS table_name, [id] AS row_key, v[1] AS rule, v[2] AS value FROM x WHERE v IS NOT NULL
