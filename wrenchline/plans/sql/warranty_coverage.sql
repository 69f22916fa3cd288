-- Lines with a part, flagged by any car's and by the same car's warranty.
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model)
SELECT l.service_id, l.basic_service, l.part_id,
  EXISTS (SELECT 1 FROM warranty_history w WHERE w.part_id = l.part_id
          AND w.service_date < l.service_date AND l.service_date <= w.expiration_date) AS covered_any_car,
  EXISTS (SELECT 1 FROM warranty_history w WHERE w.part_id = l.part_id AND w.license_plate_number = l.license_plate_number
          AND w.service_date < l.service_date AND l.service_date <= w.expiration_date) AS covered_same_car
FROM lines l WHERE l.part_id IS NOT NULL
