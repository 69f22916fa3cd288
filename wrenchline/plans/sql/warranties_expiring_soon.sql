-- Warranties ending within 30 days after 2016-11-05, with the car's owner.
SELECT c.customer_id, w.license_plate_number, w.part_id, p.name AS part_name, w.expiration_date
FROM (SELECT DISTINCT * FROM warranty_history) w
JOIN cars c ON c.license_plate_number = w.license_plate_number
LEFT JOIN parts p ON p.id = w.part_id
WHERE w.service_date <= DATE '2016-11-05' AND w.expiration_date >= DATE '2016-11-05'
  AND w.expiration_date < DATE '2016-11-05' + INTERVAL 30 DAY
