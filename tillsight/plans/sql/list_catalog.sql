-- The four catalog screens with positions within each kind.
SELECT 'product' AS kind, id, product, CAST(stocks AS DECIMAL(20,2)) AS stocks,
       CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position FROM products
UNION ALL
SELECT 'food', id, product, CAST(stocks AS DECIMAL(20,2)),
       CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) FROM foods
UNION ALL
SELECT 'beverage', id, product, CAST(stocks AS DECIMAL(20,2)),
       CAST(row_number() OVER (ORDER BY id ASC) AS INTEGER) FROM beverage
UNION ALL
SELECT 'inventory', id, product, CAST(stocks AS DECIMAL(20,2)),
       CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) FROM inventory
