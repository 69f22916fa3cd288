-- Cars with latest service type and date from their last visit by (date, id).
WITH last AS (SELECT license_plate_number, arg_max_null(service_type, (service_date, id)) AS t, MAX(service_date) AS d
              FROM service_history WHERE license_plate_number IS NOT NULL AND service_date IS NOT NULL
              GROUP BY license_plate_number)
SELECT c.license_plate_number, c.maker, c.model, c.manufacture_year, c.customer_id, c.purchase_date, c.last_recorded_mileage,
  CASE WHEN last.license_plate_number IS NULL THEN c.latest_service_type ELSE last.t END AS latest_service_type,
  CASE WHEN last.license_plate_number IS NULL THEN c.latest_service_date ELSE last.d END AS latest_service_date
FROM cars c LEFT JOIN last ON last.license_plate_number = c.license_plate_number
