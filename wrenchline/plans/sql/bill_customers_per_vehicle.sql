-- Invoices of each customer's latest visit day on or before 2016-11-05 (same-car warranty rule).
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model), priced AS (
  SELECT l.*, p.name AS part_name, p.price,
    CASE l.labor_charge_type WHEN 'low' THEN 50 WHEN 'high' THEN 65 END * l.required_hours AS labor_cost,
    EXISTS (SELECT 1 FROM warranty_history w WHERE w.part_id = l.part_id
            AND w.service_date < l.service_date AND l.service_date <= w.expiration_date) AS covered_any,
    EXISTS (SELECT 1 FROM warranty_history w WHERE w.part_id = l.part_id AND w.license_plate_number = l.license_plate_number
            AND w.service_date < l.service_date AND l.service_date <= w.expiration_date) AS covered_same
  FROM lines l JOIN parts p ON p.id = l.part_id
  WHERE l.labor_charge_type IN ('low', 'high')),
lv AS (SELECT * FROM v WHERE customer_id IS NOT NULL AND service_date IS NOT NULL AND service_date <= DATE '2016-11-05'),
m AS (SELECT customer_id, MAX(service_date) AS d FROM lv GROUP BY customer_id),
chosen AS (SELECT lv.* FROM lv JOIN m ON lv.customer_id = m.customer_id AND lv.service_date = m.d),
pl AS (SELECT p.* FROM priced p JOIN chosen c ON c.id = p.service_id),
pool AS (SELECT customer_id, service_date,
           SUM(labor_cost + CASE WHEN covered_same THEN 0 ELSE CAST(price AS BIGINT) * quantity END) AS cost,
           SUM(required_hours) AS hours
         FROM pl GROUP BY customer_id, service_date)
SELECT c.id AS service_id, c.service_date,
  CASE WHEN c.starting_time IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', c.starting_time // 3600, (c.starting_time % 3600) // 60, c.starting_time % 60) END AS starting_time,
  CASE WHEN c.starting_time IS NULL OR pool.hours IS NULL THEN NULL ELSE
    printf('%02d:%02d:%02d', ((c.starting_time + CAST(round(pool.hours * 3600) AS BIGINT)) % 86400) // 3600,
           (((c.starting_time + CAST(round(pool.hours * 3600) AS BIGINT)) % 86400) % 3600) // 60,
           ((c.starting_time + CAST(round(pool.hours * 3600) AS BIGINT)) % 86400) % 60) END AS end_time,
  c.license_plate_number,
  coalesce(t.base_type, '') || ' ' || coalesce(c.service_type, '') AS service_type,
  c.mechanic_name, CAST(pool.cost AS DOUBLE) AS total_service_cost
FROM chosen c LEFT JOIN pool ON pool.customer_id = c.customer_id AND pool.service_date = c.service_date
LEFT JOIN service_types t ON t.derived_type = c.service_type
