-- Location ids (centers, order sources and destinations) lacking S or D and four digits.
SELECT 'service_centers' AS table_name, [id] AS row_key, 'location_format' AS rule, id AS value
FROM service_centers WHERE NOT regexp_matches(id, '[SD]\d{4}')
UNION ALL
SELECT 'part_orders', [id], 'source_id_format', source_id FROM part_orders WHERE NOT regexp_matches(source_id, '[SD]\d{4}')
UNION ALL
SELECT 'part_orders', [id], 'destination_id_format', destination_id FROM part_orders WHERE NOT regexp_matches(destination_id, '[SD]\d{4}')
