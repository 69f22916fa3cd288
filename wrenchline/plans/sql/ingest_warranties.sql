-- Clean warranties: distinct rows with a full key that pass the warranty checks.
SELECT DISTINCT w.license_plate_number, w.part_id, w.service_date, w.expiration_date
FROM warranty_history w JOIN parts p ON p.id = w.part_id
WHERE w.license_plate_number IS NOT NULL AND w.part_id IS NOT NULL AND w.service_date IS NOT NULL
  AND p.warranty IS NOT NULL
  AND EXISTS (SELECT 1 FROM service_history v WHERE v.service_date = w.service_date)
  AND w.expiration_date = CAST(w.service_date + to_months(p.warranty) AS DATE)
