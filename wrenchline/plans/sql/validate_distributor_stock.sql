SELECT 'distributor_inventory' AS table_name, [maker, part_id, distributor_id] AS row_key, rule,
       CASE rule WHEN 'negative_window' THEN CAST(delivery_window AS VARCHAR)
                 WHEN 'missing_parts' THEN part_id ELSE distributor_id END AS value
FROM (SELECT *, CASE WHEN delivery_window < 0 THEN 'negative_window'
                     WHEN part_id NOT IN (SELECT id FROM parts) THEN 'missing_parts'
                     WHEN distributor_id NOT IN (SELECT id FROM distributors) THEN 'missing_distributors' END AS rule
      FROM distributor_inventory)
WHERE rule IS NOT NULL
