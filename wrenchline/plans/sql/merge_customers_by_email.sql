-- Customers whose email a smaller id also has, who stays instead, and what moves there.
WITH first AS (SELECT email_address, MIN(id) AS kept FROM customers WHERE email_address IS NOT NULL GROUP BY 1)
SELECT c.id, f.kept, (SELECT COUNT(*) FROM cars x WHERE x.customer_id = c.id),
       (SELECT COUNT(DISTINCT x.id) FROM service_history x WHERE x.customer_id = c.id)
FROM customers c JOIN first f ON c.email_address = f.email_address WHERE c.id <> f.kept
