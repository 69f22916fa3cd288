-- First stock rule broken by each inventory row.
WITH x AS (SELECT maker, part_id, service_center_id, CASE
    WHEN current_quantity < 0 THEN ['negative_quantity', CAST(current_quantity AS VARCHAR)]
    WHEN minimum_inventory_threshold < 0 THEN ['negative_threshold', CAST(minimum_inventory_threshold AS VARCHAR)]
    WHEN minimum_order_quantity < 1 THEN ['minimum_order', CAST(minimum_order_quantity AS VARCHAR)]
    WHEN delivery_window < 0 THEN ['negative_window', CAST(delivery_window AS VARCHAR)]
  END AS v FROM center_inventory)
SELECT 'center_inventory' AS table_name, [maker, part_id, service_center_id] AS row_key, v[1] AS rule, v[2] AS value
FROM x WHERE v IS NOT NULL
