-- Mean visited cars per day at each center, over days with visits.
WITH d AS (SELECT service_center_id, service_date, COUNT(license_plate_number) AS n
           FROM (SELECT DISTINCT * FROM service_history) GROUP BY service_center_id, service_date)
SELECT service_center_id, AVG(n) AS average_daily_car_count FROM d GROUP BY service_center_id
