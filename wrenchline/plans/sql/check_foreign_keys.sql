-- Child rows whose reference names no parent row.
SELECT 'employees' AS table_name, [CAST(c.id AS VARCHAR)] AS row_key, 'missing_service_centers' AS rule, c.service_center_id AS value FROM employees c WHERE c.service_center_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_centers p WHERE p.id = c.service_center_id)
UNION ALL
SELECT 'customers' AS table_name, [CAST(c.id AS VARCHAR)] AS row_key, 'missing_service_centers' AS rule, c.service_center_id AS value FROM customers c WHERE c.service_center_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_centers p WHERE p.id = c.service_center_id)
UNION ALL
SELECT 'center_inventory' AS table_name, [CAST(c.maker AS VARCHAR), CAST(c.part_id AS VARCHAR), CAST(c.service_center_id AS VARCHAR)] AS row_key, 'missing_service_centers' AS rule, c.service_center_id AS value FROM center_inventory c WHERE c.service_center_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_centers p WHERE p.id = c.service_center_id)
UNION ALL
SELECT 'service_history' AS table_name, [CAST(c.id AS VARCHAR)] AS row_key, 'missing_service_centers' AS rule, c.service_center_id AS value FROM service_history c WHERE c.service_center_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_centers p WHERE p.id = c.service_center_id)
UNION ALL
SELECT 'part_orders' AS table_name, [CAST(c.id AS VARCHAR)] AS row_key, 'missing_service_centers' AS rule, c.destination_id AS value FROM part_orders c WHERE c.destination_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_centers p WHERE p.id = c.destination_id)
UNION ALL
SELECT 'cars' AS table_name, [CAST(c.license_plate_number AS VARCHAR)] AS row_key, 'missing_customers' AS rule, c.customer_id AS value FROM cars c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT 'service_history' AS table_name, [CAST(c.id AS VARCHAR)] AS row_key, 'missing_customers' AS rule, c.customer_id AS value FROM service_history c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.id = c.customer_id)
UNION ALL
SELECT 'cars' AS table_name, [CAST(c.license_plate_number AS VARCHAR)] AS row_key, 'missing_service_types' AS rule, c.latest_service_type AS value FROM cars c WHERE c.latest_service_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_types p WHERE p.derived_type = c.latest_service_type)
UNION ALL
SELECT 'service_history' AS table_name, [CAST(c.id AS VARCHAR)] AS row_key, 'missing_service_types' AS rule, c.service_type AS value FROM service_history c WHERE c.service_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_types p WHERE p.derived_type = c.service_type)
UNION ALL
SELECT 'service_steps' AS table_name, [CAST(c.service_type AS VARCHAR), CAST(c.maker AS VARCHAR), CAST(c.model AS VARCHAR), CAST(c.basic_service AS VARCHAR)] AS row_key, 'missing_service_types' AS rule, c.service_type AS value FROM service_steps c WHERE c.service_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service_types p WHERE p.derived_type = c.service_type)
UNION ALL
SELECT 'basic_services' AS table_name, [CAST(c.name AS VARCHAR), CAST(c.maker AS VARCHAR), CAST(c.model AS VARCHAR)] AS row_key, 'missing_parts' AS rule, c.part_id AS value FROM basic_services c WHERE c.part_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parts p WHERE p.id = c.part_id)
UNION ALL
SELECT 'center_inventory' AS table_name, [CAST(c.maker AS VARCHAR), CAST(c.part_id AS VARCHAR), CAST(c.service_center_id AS VARCHAR)] AS row_key, 'missing_parts' AS rule, c.part_id AS value FROM center_inventory c WHERE c.part_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parts p WHERE p.id = c.part_id)
UNION ALL
SELECT 'warranty_history' AS table_name, [CAST(c.license_plate_number AS VARCHAR), CAST(c.part_id AS VARCHAR), CAST(c.service_date AS VARCHAR)] AS row_key, 'missing_parts' AS rule, c.part_id AS value FROM warranty_history c WHERE c.part_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parts p WHERE p.id = c.part_id)
UNION ALL
SELECT 'service_history' AS table_name, [CAST(c.id AS VARCHAR)] AS row_key, 'missing_cars' AS rule, c.license_plate_number AS value FROM service_history c WHERE c.license_plate_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cars p WHERE p.license_plate_number = c.license_plate_number)
UNION ALL
SELECT 'warranty_history' AS table_name, [CAST(c.license_plate_number AS VARCHAR), CAST(c.part_id AS VARCHAR), CAST(c.service_date AS VARCHAR)] AS row_key, 'missing_cars' AS rule, c.license_plate_number AS value FROM warranty_history c WHERE c.license_plate_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cars p WHERE p.license_plate_number = c.license_plate_number)
UNION ALL
SELECT 'service_steps' AS table_name, [CAST(c.service_type AS VARCHAR), CAST(c.maker AS VARCHAR), CAST(c.model AS VARCHAR), CAST(c.basic_service AS VARCHAR)] AS row_key, 'missing_basic_services' AS rule, c.basic_service || '|' || c.maker || '|' || c.model AS value FROM service_steps c WHERE c.basic_service IS NOT NULL AND c.maker IS NOT NULL AND c.model IS NOT NULL AND NOT EXISTS (SELECT 1 FROM basic_services p WHERE p.name = c.basic_service AND p.maker = c.maker AND p.model = c.model)
