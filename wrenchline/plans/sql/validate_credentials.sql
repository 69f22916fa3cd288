WITH marked AS (
  SELECT 'employee_passwords' AS table_name, employee_id AS id, password, 'missing_employees' AS orphan,
         regexp_matches(password, '[A-Za-z0-9_!@#%&|:.~-]{8}') AS valid, employee_id IN (SELECT id FROM employees) AS owned
  FROM employee_passwords
  UNION ALL
  SELECT 'customer_passwords', customer_id, password, 'missing_customers',
         regexp_matches(password, '[A-Za-z0-9_!@#$%&|:.~-]{8}'), customer_id IN (SELECT id FROM customers)
  FROM customer_passwords
)
SELECT table_name, [id] AS row_key,
       CASE WHEN NOT valid THEN 'password_format' WHEN password IS NULL THEN 'required_missing' ELSE orphan END AS rule,
       CASE WHEN NOT valid THEN CAST(length(password) AS VARCHAR) WHEN password IS NULL THEN NULL ELSE id END AS value
FROM marked WHERE NOT valid OR password IS NULL OR NOT owned
