-- Mean current mileage by visit center and latest service type.
SELECT v.service_center_id, c.latest_service_type, AVG(c.last_recorded_mileage) AS average_recorded_mileage
FROM cars c JOIN (SELECT DISTINCT * FROM service_history) v
  ON v.license_plate_number = c.license_plate_number AND v.service_type = c.latest_service_type
GROUP BY v.service_center_id, c.latest_service_type
