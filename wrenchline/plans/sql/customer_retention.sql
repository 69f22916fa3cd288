WITH years AS (
  SELECT DISTINCT customer_id, year(service_date) AS y FROM service_history
  WHERE customer_id IS NOT NULL AND service_date IS NOT NULL
), cohorts AS (SELECT customer_id, min(y) AS c FROM years GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY 1)
SELECT CAST(c AS INT) AS cohort_year, CAST(y - c AS INT) AS years_later, count(*) AS customers, count(*) / any_value(n) AS share
FROM years JOIN cohorts USING (customer_id) JOIN sizes USING (c) GROUP BY c, y
