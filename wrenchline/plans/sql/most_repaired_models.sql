-- Car models with the most repair visits, ties kept.
WITH v AS (SELECT DISTINCT * FROM service_history),
cnt AS (SELECT c.maker, c.model, COUNT(*) AS highest_car_count
        FROM v JOIN service_types t ON t.derived_type = v.service_type AND t.base_type = 'Repair'
        JOIN cars c ON c.license_plate_number = v.license_plate_number
        WHERE c.model IS NOT NULL GROUP BY c.maker, c.model)
SELECT * FROM cnt WHERE highest_car_count = (SELECT MAX(highest_car_count) FROM cnt)
