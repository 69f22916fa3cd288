-- First customer format rule broken by each customer row.
WITH x AS (SELECT id, CASE
    WHEN NOT regexp_matches(id, '\d{4}') THEN ['id_format', id]
    WHEN NOT regexp_matches(email_address, '[A-Za-z0-9_]*@[A-Za-z0-9_]*.[A-Za-z0-9_]*') THEN ['email_format', email_address]
    WHEN NOT regexp_matches(phone_number, '\d{3}-\d{3}-\d{4}|\d{10}') THEN ['phone_format', phone_number]
  END AS v FROM customers)
SELECT 'customers' AS table_name, [id] AS row_key, v[1] AS rule, v[2] AS value FROM x WHERE v IS NOT NULL
