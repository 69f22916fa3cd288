-- Orders, late orders and mean delay per order source, as of 2024-12-31.
SELECT source_id, COUNT(DISTINCT id) AS orders,
  COUNT(DISTINCT CASE WHEN actual_delivery_date > expected_delivery_date
                        OR (actual_delivery_date IS NULL AND expected_delivery_date < DATE '2024-12-31') THEN id END) AS late_orders,
  AVG(CAST(actual_delivery_date - expected_delivery_date AS DOUBLE)) AS avg_delay_days
FROM (SELECT DISTINCT * FROM part_orders) GROUP BY source_id
