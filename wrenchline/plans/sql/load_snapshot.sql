-- Rows per table.
SELECT 'service_centers' AS table_name, COUNT(*) AS row_count FROM service_centers
UNION ALL SELECT 'employees', COUNT(*) FROM employees
UNION ALL SELECT 'parts', COUNT(*) FROM parts
UNION ALL SELECT 'service_types', COUNT(*) FROM service_types
UNION ALL SELECT 'basic_services', COUNT(*) FROM basic_services
UNION ALL SELECT 'service_steps', COUNT(*) FROM service_steps
UNION ALL SELECT 'center_inventory', COUNT(*) FROM center_inventory
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'cars', COUNT(*) FROM cars
UNION ALL SELECT 'service_history', COUNT(*) FROM service_history
UNION ALL SELECT 'warranty_history', COUNT(*) FROM warranty_history
UNION ALL SELECT 'part_orders', COUNT(*) FROM part_orders
