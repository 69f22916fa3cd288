-- Owners of cars that never had a visit of type 'A' (SQL NOT IN semantics).
SELECT c.customer_id, cu.name
FROM cars c JOIN customers cu ON cu.id = c.customer_id
WHERE c.license_plate_number NOT IN (SELECT license_plate_number FROM service_history WHERE service_type = 'A')
