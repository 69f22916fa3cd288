-- Visits, first and last visit and total billed per customer.
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model), priced AS (
  SELECT l.*, CASE l.labor_charge_type WHEN 'low' THEN 50 WHEN 'high' THEN 65 END * l.required_hours
    + CASE WHEN EXISTS (SELECT 1 FROM warranty_history w WHERE w.part_id = l.part_id
                        AND w.service_date < l.service_date AND l.service_date <= w.expiration_date) THEN 0
           ELSE CAST(p.price AS BIGINT) * l.quantity END AS line_cost
  FROM lines l JOIN parts p ON p.id = l.part_id WHERE l.labor_charge_type IN ('low', 'high')),
b AS (SELECT customer_id, COUNT(DISTINCT id) AS visits, MIN(service_date) AS first_visit, MAX(service_date) AS last_visit
      FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id),
s AS (SELECT customer_id, SUM(line_cost) AS spend FROM priced WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT b.*, coalesce(s.spend, 0.0) AS spend FROM b LEFT JOIN s ON s.customer_id = b.customer_id
