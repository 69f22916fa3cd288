WITH lines AS (
  SELECT v.service_center_id AS center, p.maker, p.name, v.service_date AS day, b.quantity
  FROM (SELECT DISTINCT * FROM service_history) v
  JOIN cars c USING (license_plate_number)
  JOIN service_steps s ON s.service_type = v.service_type
    AND ((s.maker IS NULL AND s.model IS NULL) OR (s.maker = c.maker AND s.model = c.model))
  JOIN basic_services b ON b.name = s.basic_service AND b.maker = c.maker AND b.model = c.model
  JOIN parts p ON p.id = b.part_id
), moves AS (
  SELECT destination_id AS center, maker, part AS name, actual_delivery_date AS day, quantity AS r, 0 AS s, 0 AS u FROM part_orders
  UNION ALL SELECT source_id, maker, part, actual_delivery_date, 0, quantity, 0 FROM part_orders
  UNION ALL SELECT center, maker, name, day, 0, 0, quantity FROM lines
), months AS (
  SELECT center, maker, name, CAST(date_trunc('month', day) AS DATE) AS month_start,
         CAST(coalesce(sum(r), 0) AS BIGINT) AS received, CAST(coalesce(sum(s), 0) AS BIGINT) AS shipped,
         CAST(coalesce(sum(u), 0) AS BIGINT) AS used
  FROM moves WHERE center IN (SELECT id FROM service_centers) AND maker IS NOT NULL AND name IS NOT NULL AND day IS NOT NULL
  GROUP BY ALL
)
SELECT center AS service_center_id, maker, name AS part_name, month_start, received, shipped, used,
       CAST(sum(received - shipped - used) OVER (PARTITION BY center, maker, name ORDER BY month_start) AS BIGINT) AS net_to_date
FROM months
