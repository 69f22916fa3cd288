-- Cars past a maintenance threshold for their model that never had that maintenance.
WITH t AS (SELECT s.service_type, s.maker, s.model, MIN(s.mileage_threshold) AS mileage_threshold
           FROM service_steps s JOIN service_types st ON st.derived_type = s.service_type AND contains(st.base_type, 'Maintenance')
           WHERE s.mileage_threshold IS NOT NULL GROUP BY s.service_type, s.maker, s.model)
SELECT c.license_plate_number, t.service_type, t.mileage_threshold, c.last_recorded_mileage, c.customer_id
FROM cars c JOIN t ON t.maker = c.maker AND t.model = c.model
WHERE c.last_recorded_mileage >= t.mileage_threshold
  AND NOT EXISTS (SELECT 1 FROM service_history v WHERE v.license_plate_number = c.license_plate_number AND v.service_type = t.service_type)
