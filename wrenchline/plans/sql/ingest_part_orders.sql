-- Accepted orders: a non-null id, an O-id, a known part of that maker and a positive quantity.
SELECT DISTINCT o.* FROM part_orders o
WHERE o.id IS NOT NULL AND regexp_matches(o.id, 'O\d{4}')
  AND EXISTS (SELECT 1 FROM parts p WHERE p.maker = o.maker AND p.name = o.part)
  AND NOT coalesce(o.quantity < 1, false)
