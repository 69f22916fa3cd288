-- Customers whose email is also held by another customer row.
SELECT 'customers' AS table_name, [id] AS row_key, 'duplicate_email' AS rule, email_address AS value
FROM customers c
WHERE email_address IS NOT NULL
  AND (SELECT COUNT(*) FROM customers d WHERE d.email_address = c.email_address) > 1
