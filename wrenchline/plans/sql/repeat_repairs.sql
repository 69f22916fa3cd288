-- Repairs repeating the same diagnosis on the same car within 30 days.
WITH r AS (SELECT DISTINCT v.id, v.license_plate_number, v.service_type, v.service_date
           FROM service_history v JOIN service_types t ON t.derived_type = v.service_type AND t.base_type = 'Repair'
           WHERE v.license_plate_number IS NOT NULL AND v.service_date IS NOT NULL),
p AS (SELECT *, lag(id) OVER w AS previous_service_id, lag(service_date) OVER w AS pd FROM r
      WINDOW w AS (PARTITION BY license_plate_number, service_type ORDER BY service_date, id))
SELECT id AS service_id, license_plate_number, service_type, service_date, previous_service_id,
       CAST(service_date - pd AS INTEGER) AS days_since
FROM p WHERE previous_service_id IS NOT NULL AND service_date - pd <= 30
