-- Rows whose required group is entirely null.
SELECT 'service_centers' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM service_centers WHERE name IS NULL AND address IS NULL AND telephone_number IS NULL
UNION ALL
SELECT 'employees' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM employees WHERE name IS NULL AND address IS NULL AND email_address IS NULL AND phone_number IS NULL AND starting_date IS NULL AND compensation IS NULL
UNION ALL
SELECT 'parts' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM parts WHERE name IS NULL AND price IS NULL
UNION ALL
SELECT 'service_types' AS table_name, [CAST(derived_type AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM service_types WHERE base_type IS NULL
UNION ALL
SELECT 'basic_services' AS table_name, [CAST(name AS VARCHAR), CAST(maker AS VARCHAR), CAST(model AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM basic_services WHERE required_hours IS NULL AND quantity IS NULL
UNION ALL
SELECT 'center_inventory' AS table_name, [CAST(maker AS VARCHAR), CAST(part_id AS VARCHAR), CAST(service_center_id AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM center_inventory WHERE delivery_window IS NULL AND current_quantity IS NULL AND minimum_inventory_threshold IS NULL AND minimum_order_quantity IS NULL
UNION ALL
SELECT 'customers' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM customers WHERE name IS NULL AND address IS NULL AND email_address IS NULL AND phone_number IS NULL
UNION ALL
SELECT 'cars' AS table_name, [CAST(license_plate_number AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM cars WHERE manufacture_year IS NULL AND purchase_date IS NULL
UNION ALL
SELECT 'service_history' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM service_history WHERE service_date IS NULL AND starting_time IS NULL AND mechanic_name IS NULL
UNION ALL
SELECT 'warranty_history' AS table_name, [CAST(license_plate_number AS VARCHAR), CAST(part_id AS VARCHAR), CAST(service_date AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM warranty_history WHERE service_date IS NULL AND expiration_date IS NULL
UNION ALL
SELECT 'part_orders' AS table_name, [CAST(id AS VARCHAR)] AS row_key, 'required_missing' AS rule, CAST(NULL AS VARCHAR) AS value FROM part_orders WHERE order_placement_date IS NULL AND expected_delivery_date IS NULL AND part IS NULL AND quantity IS NULL
