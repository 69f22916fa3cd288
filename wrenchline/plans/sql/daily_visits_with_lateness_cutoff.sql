-- Visits recorded within 30 days after their service day, and those recorded later.
SELECT service_center_id, service_date,
  COUNT(DISTINCT CASE WHEN recorded_at < CAST(service_date + INTERVAL 31 DAY AS TIMESTAMP) THEN id END) AS on_time_visits,
  COUNT(DISTINCT CASE WHEN NOT (recorded_at < CAST(service_date + INTERVAL 31 DAY AS TIMESTAMP)) THEN id END) AS late_visits
FROM service_history WHERE service_date IS NOT NULL GROUP BY service_center_id, service_date
