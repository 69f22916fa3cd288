-- Orders delivered late or open past their promised date, with weekdays late as of 2024-12-31.
WITH o AS (SELECT DISTINCT * FROM part_orders WHERE expected_delivery_date IS NOT NULL),
d AS (SELECT o.*, coalesce(actual_delivery_date, DATE '2024-12-31') AS until,
        (SELECT COUNT(*) FROM range(1, greatest(CAST(coalesce(actual_delivery_date, DATE '2024-12-31') - expected_delivery_date AS BIGINT), 0) + 1) t(k)
         WHERE dayofweek(expected_delivery_date + CAST(k AS INTEGER)) NOT IN (0, 6)) AS business_days_late
      FROM o)
SELECT id AS order_id, source_id, destination_id, expected_delivery_date, actual_delivery_date,
       actual_delivery_date IS NULL AS still_open, CAST(business_days_late AS INTEGER) AS business_days_late,
       printf('Order %s of %s %s from %s is %d business days late%s', id, coalesce(maker, ''), coalesce(part, ''),
              coalesce(source_id, 'unknown source'), business_days_late,
              CASE WHEN actual_delivery_date IS NULL THEN ' and not yet delivered' ELSE '' END) AS order_message
FROM d WHERE until > expected_delivery_date
