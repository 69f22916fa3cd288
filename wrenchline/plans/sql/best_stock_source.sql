-- Centers holding 'Air Filter' with the shortest delivery window, then the largest stock.
WITH s AS (SELECT i.service_center_id, p.name AS part_name, p.maker, i.delivery_window, i.current_quantity
           FROM center_inventory i JOIN parts p ON p.id = i.part_id WHERE p.name = 'Air Filter'),
f AS (SELECT * FROM s WHERE delivery_window = (SELECT MIN(delivery_window) FROM s))
SELECT * FROM f WHERE current_quantity = (SELECT MAX(current_quantity) FROM f)
