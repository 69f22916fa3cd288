-- Mean days between consecutive visit dates of a car, per maker and model.
WITH d AS (SELECT DISTINCT v.license_plate_number, v.service_date, c.maker, c.model
           FROM service_history v JOIN cars c ON c.license_plate_number = v.license_plate_number
           WHERE v.service_date IS NOT NULL),
g AS (SELECT *, service_date - lag(service_date) OVER (PARTITION BY license_plate_number ORDER BY service_date) AS gap FROM d)
SELECT maker, model, COUNT(DISTINCT license_plate_number) AS cars, COUNT(*) AS intervals, AVG(CAST(gap AS DOUBLE)) AS avg_interval_days
FROM g WHERE gap IS NOT NULL GROUP BY maker, model
