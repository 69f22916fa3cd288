-- Each raw mechanic name with the single employee whose normalised name matches.
WITH k AS (SELECT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS key, COUNT(DISTINCT id) AS matches, MIN(id) AS only_id
           FROM employees WHERE name IS NOT NULL AND id IS NOT NULL GROUP BY 1),
n AS (SELECT mechanic_name, COUNT(DISTINCT id) AS visits FROM service_history WHERE mechanic_name IS NOT NULL GROUP BY 1)
SELECT n.mechanic_name, CASE WHEN k.matches = 1 THEN k.only_id END AS employee_id,
       coalesce(k.matches, 0) AS matches, n.visits
FROM n LEFT JOIN k ON k.key = lower(trim(regexp_replace(n.mechanic_name, '\s+', ' ', 'g')))
