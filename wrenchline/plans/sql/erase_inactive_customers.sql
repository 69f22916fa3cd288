-- Customers whose dated visits all lie before 2022 and who have something left to erase.
SELECT c.id, MAX(v.service_date), EXISTS (SELECT 1 FROM customer_passwords p WHERE p.customer_id = c.id) AS secret
FROM customers c JOIN service_history v ON v.customer_id = c.id AND v.service_date IS NOT NULL
GROUP BY c.id, c.name, c.address, c.email_address, c.phone_number
HAVING MAX(v.service_date) < DATE '2022-01-01'
   AND (secret OR c.name IS DISTINCT FROM 'erased' OR COALESCE(c.address, c.email_address, c.phone_number) IS NOT NULL)
