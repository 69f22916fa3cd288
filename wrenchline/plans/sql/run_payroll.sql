-- Each employee's hours and pay for every month from the first visit, or their start, to the last visit.
WITH months AS (
  SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(service_date)), date_trunc('month', MAX(service_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS m FROM service_history),
due AS (SELECT e.*, m FROM employees e, months
        WHERE e.starting_date IS NULL OR m >= date_trunc('month', e.starting_date)),
hours AS (
  SELECT v.id, v.service_center_id AS center, v.mechanic_name, CAST(date_trunc('month', v.service_date) AS DATE) AS m,
         SUM(CAST(b.required_hours AS DOUBLE)) AS h
  FROM (SELECT DISTINCT * FROM service_history) v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model GROUP BY ALL),
staff AS (
  SELECT service_center_id AS center, lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS k, MIN(id) AS id
  FROM employees WHERE name IS NOT NULL GROUP BY ALL HAVING COUNT(*) = 1),
worked AS (
  SELECT s.id, h.m, SUM(h.h) AS h FROM hours h
  JOIN staff s ON s.center = h.center AND s.k = lower(trim(regexp_replace(h.mechanic_name, '\s+', ' ', 'g'))) GROUP BY ALL)
SELECT d.id, d.m, COALESCE(w.h, 0),
       CASE WHEN d.compensation < 0 THEN NULL WHEN d.payroll_frequency = 'hourly' THEN d.compensation * COALESCE(w.h, 0)
            WHEN d.payroll_frequency = 'monthly' THEN CAST(d.compensation AS DOUBLE) END
FROM due d LEFT JOIN worked w ON w.id = d.id AND w.m = d.m
