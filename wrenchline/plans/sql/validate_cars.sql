-- First car rule broken by each car row.
WITH x AS (SELECT license_plate_number AS k, CASE
    WHEN NOT regexp_matches(license_plate_number, '[A-Za-z0-9]{3}-[A-Za-z0-9]{4}') THEN ['plate_format', license_plate_number]
    WHEN manufacture_year < 1886 OR manufacture_year > 2022 THEN ['year_range', CAST(manufacture_year AS VARCHAR)]
    WHEN last_recorded_mileage < 0 THEN ['negative_mileage', CAST(last_recorded_mileage AS VARCHAR)]
  END AS v FROM cars)
SELECT 'cars' AS table_name, [k] AS row_key, v[1] AS rule, v[2] AS value FROM x WHERE v IS NOT NULL
