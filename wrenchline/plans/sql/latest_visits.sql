-- Each customer's visits on their last service date on or before 2016-11-05.
WITH v AS (SELECT DISTINCT * FROM service_history
           WHERE customer_id IS NOT NULL AND service_date IS NOT NULL AND service_date <= DATE '2016-11-05'),
m AS (SELECT customer_id, MAX(service_date) AS d FROM v GROUP BY customer_id)
SELECT v.customer_id, v.id AS service_id, v.service_date, v.license_plate_number, v.service_center_id
FROM v JOIN m ON v.customer_id = m.customer_id AND v.service_date = m.d
