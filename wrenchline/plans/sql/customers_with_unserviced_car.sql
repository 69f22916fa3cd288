-- Owners of cars whose stored latest service type is the empty string.
SELECT c.customer_id, cu.name
FROM cars c JOIN customers cu ON cu.id = c.customer_id
WHERE c.latest_service_type = ''
