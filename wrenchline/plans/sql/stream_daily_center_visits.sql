-- Visits and distinct cars per center and day over the whole visit table.
SELECT service_center_id, service_date, COUNT(DISTINCT id) AS visits, COUNT(DISTINCT license_plate_number) AS cars
FROM service_history GROUP BY service_center_id, service_date
