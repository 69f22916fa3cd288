-- Stock of center S0001 with the part's maker and name.
SELECT i.service_center_id, p.maker, p.name, i.current_quantity, i.minimum_inventory_threshold, i.minimum_order_quantity
FROM center_inventory i JOIN parts p ON p.id = i.part_id WHERE i.service_center_id = 'S0001'
