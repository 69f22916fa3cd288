-- Repeated keys and null key parts in every table.
SELECT 'service_centers' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM service_centers WHERE id IS NULL
UNION ALL
SELECT 'service_centers', [CAST(id AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM service_centers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'employees' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM employees WHERE id IS NULL
UNION ALL
SELECT 'employees', [CAST(id AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM employees WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'parts' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM parts WHERE id IS NULL
UNION ALL
SELECT 'parts', [CAST(id AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM parts WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'service_types' AS table_name, [CAST(derived_type AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM service_types WHERE derived_type IS NULL
UNION ALL
SELECT 'service_types', [CAST(derived_type AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM service_types WHERE derived_type IS NOT NULL GROUP BY derived_type HAVING COUNT(*) > 1
UNION ALL
SELECT 'basic_services' AS table_name, [CAST(name AS VARCHAR), CAST(maker AS VARCHAR), CAST(model AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM basic_services WHERE name IS NULL OR maker IS NULL OR model IS NULL
UNION ALL
SELECT 'basic_services', [CAST(name AS VARCHAR), CAST(maker AS VARCHAR), CAST(model AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM basic_services WHERE name IS NOT NULL AND maker IS NOT NULL AND model IS NOT NULL GROUP BY name, maker, model HAVING COUNT(*) > 1
UNION ALL
SELECT 'service_steps' AS table_name, [CAST(service_type AS VARCHAR), CAST(maker AS VARCHAR), CAST(model AS VARCHAR), CAST(basic_service AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM service_steps WHERE service_type IS NULL OR basic_service IS NULL
UNION ALL
SELECT 'service_steps', [CAST(service_type AS VARCHAR), CAST(maker AS VARCHAR), CAST(model AS VARCHAR), CAST(basic_service AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM service_steps WHERE service_type IS NOT NULL AND basic_service IS NOT NULL GROUP BY service_type, maker, model, basic_service HAVING COUNT(*) > 1
UNION ALL
SELECT 'center_inventory' AS table_name, [CAST(maker AS VARCHAR), CAST(part_id AS VARCHAR), CAST(service_center_id AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM center_inventory WHERE maker IS NULL OR part_id IS NULL OR service_center_id IS NULL
UNION ALL
SELECT 'center_inventory', [CAST(maker AS VARCHAR), CAST(part_id AS VARCHAR), CAST(service_center_id AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM center_inventory WHERE maker IS NOT NULL AND part_id IS NOT NULL AND service_center_id IS NOT NULL GROUP BY maker, part_id, service_center_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM customers WHERE id IS NULL
UNION ALL
SELECT 'customers', [CAST(id AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'cars' AS table_name, [CAST(license_plate_number AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM cars WHERE license_plate_number IS NULL
UNION ALL
SELECT 'cars', [CAST(license_plate_number AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM cars WHERE license_plate_number IS NOT NULL GROUP BY license_plate_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'service_history' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM service_history WHERE id IS NULL
UNION ALL
SELECT 'service_history', [CAST(id AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM service_history WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'warranty_history' AS table_name, [CAST(license_plate_number AS VARCHAR), CAST(part_id AS VARCHAR), CAST(service_date AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM warranty_history WHERE license_plate_number IS NULL OR part_id IS NULL OR service_date IS NULL
UNION ALL
SELECT 'warranty_history', [CAST(license_plate_number AS VARCHAR), CAST(part_id AS VARCHAR), CAST(service_date AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM warranty_history WHERE license_plate_number IS NOT NULL AND part_id IS NOT NULL AND service_date IS NOT NULL GROUP BY license_plate_number, part_id, service_date HAVING COUNT(*) > 1
UNION ALL
SELECT 'part_orders' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'null_key' AS rule, CAST(NULL AS VARCHAR) AS value FROM part_orders WHERE id IS NULL
UNION ALL
SELECT 'part_orders', [CAST(id AS VARCHAR)], 'duplicate_key', CAST(COUNT(*) AS VARCHAR) FROM part_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
