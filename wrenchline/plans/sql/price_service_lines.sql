-- Priced lines; any car's warranty makes the part free.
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
  WHERE l.labor_charge_type IN ('low', 'high'))
SELECT service_id, basic_service, part_id, labor_cost,
  CASE WHEN covered_any THEN 0 ELSE CAST(price AS BIGINT) * quantity END AS part_cost,
  labor_cost + CASE WHEN covered_any THEN 0 ELSE CAST(price AS BIGINT) * quantity END AS line_cost,
  covered_any AS covered
FROM priced
