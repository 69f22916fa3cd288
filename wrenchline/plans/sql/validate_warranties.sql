-- Warranty rows that are not backed by a warrantied part, a visit that day and the right expiry.
SELECT 'warranty_history' AS table_name,
  [license_plate_number, part_id, CAST(w.service_date AS VARCHAR)] AS row_key,
  'illicit_warranty' AS rule, CAST(expiration_date AS VARCHAR) AS value
FROM warranty_history w LEFT JOIN parts p ON p.id = w.part_id
WHERE NOT coalesce(p.warranty IS NOT NULL
  AND EXISTS (SELECT 1 FROM service_history v WHERE v.service_date = w.service_date)
  AND w.expiration_date = CAST(w.service_date + to_months(p.warranty) AS DATE), false)
