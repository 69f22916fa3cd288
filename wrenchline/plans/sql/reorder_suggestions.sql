-- Stock rows below their minimum threshold.
SELECT i.service_center_id, i.part_id, i.maker, p.name AS part_name, i.current_quantity,
       i.minimum_inventory_threshold, i.minimum_order_quantity AS order_quantity
FROM center_inventory i LEFT JOIN parts p ON p.id = i.part_id
WHERE i.current_quantity < i.minimum_inventory_threshold
