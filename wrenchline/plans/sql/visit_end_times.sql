-- Start and end clock time of every visit's catalogue work.
WITH v AS (SELECT DISTINCT * FROM service_history),
lines AS (
  SELECT v.id AS service_id, v.service_type, c.maker, c.model, s.basic_service, b.part_id, b.quantity,
         CAST(b.required_hours AS DOUBLE) AS required_hours, b.labor_charge_type,
         v.service_date, v.license_plate_number, v.customer_id, v.service_center_id, v.mechanic_name, v.starting_time
  FROM v JOIN cars c ON v.license_plate_number = c.license_plate_number
  JOIN service_steps s ON s.service_type = v.service_type
       AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model),
h AS (SELECT service_id, SUM(required_hours) AS total_hours FROM lines GROUP BY service_id),
d AS (SELECT DISTINCT id, starting_time FROM service_history)
SELECT d.id AS service_id,
  CASE WHEN d.starting_time IS NULL THEN NULL ELSE printf('%02d:%02d:%02d', d.starting_time // 3600, (d.starting_time % 3600) // 60, d.starting_time % 60) END AS starting_time,
  CASE WHEN d.starting_time IS NULL OR h.total_hours IS NULL THEN NULL ELSE
    printf('%02d:%02d:%02d', ((d.starting_time + CAST(round(h.total_hours * 3600) AS BIGINT)) % 86400) // 3600,
           (((d.starting_time + CAST(round(h.total_hours * 3600) AS BIGINT)) % 86400) % 3600) // 60,
           ((d.starting_time + CAST(round(h.total_hours * 3600) AS BIGINT)) % 86400) % 60) END AS end_time,
  h.total_hours
FROM d LEFT JOIN h ON h.service_id = d.id
