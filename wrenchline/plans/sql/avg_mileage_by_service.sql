-- Mean current mileage by latest service type, weighted by visits of that type.
SELECT c.latest_service_type, AVG(c.last_recorded_mileage) AS average_recorded_mileage
FROM cars c JOIN (SELECT DISTINCT * FROM service_history) v
  ON v.license_plate_number = c.license_plate_number AND v.service_type = c.latest_service_type
GROUP BY c.latest_service_type
