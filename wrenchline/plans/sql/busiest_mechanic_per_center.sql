-- Mechanics with the highest total hours within their own center.
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model),
t AS (SELECT service_center_id, mechanic_name AS name, SUM(required_hours) AS total_service_hours
      FROM lines GROUP BY service_center_id, mechanic_name),
m AS (SELECT service_center_id, MAX(total_service_hours) AS best FROM t GROUP BY service_center_id)
SELECT t.* FROM t JOIN m ON t.service_center_id IS NOT DISTINCT FROM m.service_center_id AND t.total_service_hours = m.best
