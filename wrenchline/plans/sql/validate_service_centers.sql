-- Centers whose telephone lacks the d.ddd.ddd.dddd shape anywhere.
SELECT 'service_centers' AS table_name, [id] AS row_key, 'phone_format' AS rule, telephone_number AS value
FROM service_centers WHERE NOT regexp_matches(telephone_number, '\d.\d{3}.\d{3}.\d{4}')
