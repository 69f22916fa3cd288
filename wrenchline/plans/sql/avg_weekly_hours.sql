-- Mean weekly hours per mechanic name over weeks with lines.
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model),
w AS (SELECT mechanic_name, date_trunc('week', service_date) AS wk, SUM(required_hours) AS h
      FROM lines GROUP BY mechanic_name, date_trunc('week', service_date))
SELECT mechanic_name, AVG(h) AS average_weekly_service_hours FROM w GROUP BY mechanic_name
