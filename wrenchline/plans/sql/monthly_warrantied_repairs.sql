-- Per month start, the repair parts whose warranty ran in the month before it.
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model),
r AS (SELECT DISTINCT l.license_plate_number, l.service_date, l.part_id
      FROM lines l JOIN service_types t ON t.derived_type = l.service_type AND t.base_type = 'Repair'),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(service_date)), date_trunc('month', MAX(service_date)), INTERVAL 1 MONTH)) AS DATE) AS m
           FROM service_history)
SELECT months.m AS month_start,
  (SELECT COUNT(*) FROM r WHERE EXISTS (SELECT 1 FROM warranty_history w
      WHERE w.license_plate_number = r.license_plate_number AND w.service_date = r.service_date AND w.part_id = r.part_id
        AND w.service_date < months.m AND w.expiration_date >= months.m - INTERVAL 1 MONTH)) AS repair_count
FROM months
