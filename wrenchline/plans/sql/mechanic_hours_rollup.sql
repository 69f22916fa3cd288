-- Monthly hours by mechanic and center, center subtotals and chain totals.
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model),
h AS (SELECT service_center_id, mechanic_name, CAST(date_trunc('month', service_date) AS DATE) AS month_start, required_hours FROM lines)
SELECT 'mechanic' AS level, service_center_id, mechanic_name, month_start, SUM(required_hours) AS hours FROM h GROUP BY service_center_id, mechanic_name, month_start
UNION ALL
SELECT 'center', service_center_id, NULL, month_start, SUM(required_hours) FROM h GROUP BY service_center_id, month_start
UNION ALL
SELECT 'all', NULL, NULL, month_start, SUM(required_hours) FROM h GROUP BY month_start
