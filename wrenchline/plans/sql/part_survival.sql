-- Share of each part in use by age, replaced parts against all that reached the age.
WITH fitted AS (
  SELECT DISTINCT v.license_plate_number AS car, b.part_id, v.service_date AS d
  FROM service_history v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model
  WHERE b.part_id IS NOT NULL AND v.service_date IS NOT NULL),
spans AS (SELECT *, (SELECT MIN(n.d) FROM fitted n WHERE n.car = f.car AND n.part_id = f.part_id AND n.d > f.d) AS next FROM fitted f),
ages AS (SELECT part_id, next IS NOT NULL AS over,
         (COALESCE(next, (SELECT MAX(service_date) FROM service_history)) - d) // 30 AS age FROM spans),
steps AS (SELECT DISTINCT part_id, age FROM ages WHERE over),
counts AS (SELECT s.part_id, s.age, COUNT(*) AS at_risk, COUNT(*) FILTER (a.over AND a.age = s.age) AS replaced
           FROM steps s JOIN ages a ON a.part_id = s.part_id AND a.age >= s.age GROUP BY ALL)
SELECT c.part_id, c.age, c.at_risk, c.replaced,
       (SELECT PRODUCT(1 - l.replaced / l.at_risk) FROM counts l WHERE l.part_id = c.part_id AND l.age <= c.age)
FROM counts c
