-- Plates, types and mechanics on visits that equal exactly one known value but for case, blanks and hyphens.
WITH known AS (
  SELECT DISTINCT 'license_plate_number' AS col, license_plate_number AS v FROM cars
  UNION SELECT 'service_type', derived_type FROM service_types
  UNION SELECT 'mechanic_name', name FROM employees),
used AS (
  SELECT DISTINCT id, 'license_plate_number' AS col, license_plate_number AS v FROM service_history
  UNION SELECT id, 'service_type', service_type FROM service_history
  UNION SELECT id, 'mechanic_name', mechanic_name FROM service_history),
keys AS (
  SELECT col, lower(replace(replace(v, ' ', ''), '-', '')) AS k, MIN(v) AS v FROM known
  WHERE v IS NOT NULL GROUP BY ALL HAVING COUNT(*) = 1 AND k <> '')
SELECT u.id, u.col, u.v, k.v FROM used u
JOIN keys k ON k.col = u.col AND k.k = lower(replace(replace(u.v, ' ', ''), '-', ''))
WHERE NOT EXISTS (SELECT 1 FROM known x WHERE x.col = u.col AND x.v = u.v)
