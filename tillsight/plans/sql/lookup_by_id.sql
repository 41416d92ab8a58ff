-- Products and members for the default id list.
SELECT 'product' AS kind, id, product AS name FROM products WHERE id IN (1, 2, 3, 3, 10, 25, 999999999)
UNION ALL
SELECT 'member', id, name FROM members WHERE id IN (1, 2, 3, 3, 10, 25, 999999999)
