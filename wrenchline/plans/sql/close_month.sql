-- December 2024 by center: visits, new warranties, revenue, units used and stock rows then below their threshold.
WITH v AS (SELECT DISTINCT * FROM service_history WHERE service_date >= DATE '2024-12-01' AND service_date < DATE '2025-01-01'),
lines AS (
  SELECT v.service_center_id AS center, v.license_plate_number AS car, v.service_date AS d, c.maker, b.part_id, b.quantity,
         b.labor_charge_type AS labor, CAST(b.required_hours AS DOUBLE) AS hours
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model),
issued AS (
  SELECT DISTINCT l.car, l.part_id, l.d, CAST(l.d + to_months(p.warranty) AS DATE) AS expires
  FROM lines l JOIN parts p ON p.id = l.part_id WHERE p.warranty IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM warranty_history w WHERE w.license_plate_number = l.car AND w.part_id = l.part_id AND w.service_date = l.d)),
warranties AS (SELECT part_id, service_date AS d, expiration_date AS expires FROM warranty_history
               UNION ALL SELECT part_id, d, expires FROM issued),
cost AS (
  SELECT l.center, CASE l.labor WHEN 'low' THEN 50 ELSE 65 END * l.hours + CASE WHEN EXISTS (
      SELECT 1 FROM warranties w WHERE w.part_id = l.part_id AND w.d < l.d AND l.d <= w.expires)
    THEN 0 ELSE CAST(p.price AS BIGINT) * l.quantity END AS c
  FROM lines l JOIN parts p ON p.id = l.part_id WHERE l.labor IN ('low', 'high')),
stock AS (
  SELECT i.service_center_id AS center, i.minimum_inventory_threshold AS least, i.current_quantity - COALESCE((
    SELECT SUM(quantity) FROM lines l WHERE l.center = i.service_center_id AND l.part_id = i.part_id AND l.maker = i.maker), 0) AS q
  FROM center_inventory i),
centers AS (SELECT service_center_id AS center FROM v UNION SELECT service_center_id FROM center_inventory)
SELECT center, (SELECT COUNT(DISTINCT id) FROM v WHERE service_center_id IS NOT DISTINCT FROM c.center),
  (SELECT COUNT(*) FROM (SELECT DISTINCT l.car, l.part_id, l.d FROM lines l JOIN issued USING (car, part_id, d)
                         WHERE l.center IS NOT DISTINCT FROM c.center)),
  COALESCE((SELECT SUM(c) FROM cost x WHERE x.center IS NOT DISTINCT FROM c.center), 0),
  COALESCE((SELECT SUM(quantity) FROM lines l WHERE l.part_id IS NOT NULL AND l.center IS NOT DISTINCT FROM c.center), 0),
  (SELECT COUNT(*) FROM stock s WHERE s.center IS NOT DISTINCT FROM c.center AND s.q < s.least)
FROM centers c
