-- Orders for 2025-01-01 from the demand of the three months before, each with its fastest source.
WITH lines AS (
  SELECT v.service_center_id, b.part_id, b.quantity
  FROM (SELECT DISTINCT * FROM service_history) v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model
  WHERE v.service_date >= DATE '2024-10-01' AND v.service_date < DATE '2025-01-01'),
demand AS (
  SELECT service_center_id, part_id, SUM(quantity) AS units FROM lines
  WHERE service_center_id IS NOT NULL AND part_id IS NOT NULL GROUP BY ALL),
stock AS (
  SELECT service_center_id, part_id, SUM(current_quantity) AS q, MAX(minimum_inventory_threshold) AS t,
         MAX(minimum_order_quantity) AS m
  FROM center_inventory WHERE service_center_id IS NOT NULL AND part_id IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT service_center_id, part_id, COALESCE(units, 0) / 3 AS forecast, COALESCE(q, 0) AS q,
         COALESCE(t, 0) AS t, COALESCE(m, 0) AS m
  FROM demand FULL JOIN stock USING (service_center_id, part_id)),
orders AS (
  SELECT *, GREATEST(CEIL(forecast + t - q), m) AS wanted FROM pairs WHERE forecast + t - q > 0),
sources AS (
  SELECT part_id, distributor_id AS source_id, delivery_window, NULL AS center, NULL AS q FROM distributor_inventory
  UNION ALL
  SELECT part_id, service_center_id, delivery_window, service_center_id, current_quantity FROM center_inventory
  WHERE current_quantity IS NOT NULL)
SELECT o.service_center_id, o.part_id, CAST(o.forecast AS DOUBLE), CAST(o.q AS BIGINT), CAST(o.wanted AS BIGINT),
       s.source_id, s.delivery_window
FROM orders o LEFT JOIN sources s
  ON s.part_id = o.part_id AND s.delivery_window >= 0
  AND (s.center IS NULL OR (s.center <> o.service_center_id AND s.q >= o.wanted))
QUALIFY ROW_NUMBER() OVER (PARTITION BY o.service_center_id, o.part_id ORDER BY s.delivery_window, s.source_id) = 1
