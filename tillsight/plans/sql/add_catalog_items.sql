-- Valid add messages as catalog rows with defaults.
SELECT seq, 'product' AS kind, CASE WHEN json_type(json_extract(body, '$.product'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.product') ->> '$.product' END AS product, CAST(round(CASE WHEN json_type(json_extract(body, '$.product'), '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.product') ->> '$.price' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.product'), '$.price') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.product') ->> '$.price' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS price,
       TRY_CAST(coalesce(CASE WHEN json_type(json_extract(body, '$.product'), '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.product') ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.product'), '$.stocks') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.product') ->> '$.stocks' AS DECIMAL(38,10)) END, 0) AS BIGINT) AS stocks
FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addProduct') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.product') = 'OBJECT' AND coalesce(CASE WHEN json_type(json_extract(body, '$.product'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.product') ->> '$.product' END, '') <> ''
UNION ALL
SELECT seq, 'food' AS kind, CASE WHEN json_type(json_extract(body, '$.food'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.food') ->> '$.product' END AS product, CAST(round(CASE WHEN json_type(json_extract(body, '$.food'), '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.food') ->> '$.price' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.food'), '$.price') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.food') ->> '$.price' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS price,
       TRY_CAST(coalesce(CASE WHEN json_type(json_extract(body, '$.food'), '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.food') ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.food'), '$.stocks') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.food') ->> '$.stocks' AS DECIMAL(38,10)) END, 0) AS BIGINT) AS stocks
FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addFood') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.food') = 'OBJECT' AND coalesce(CASE WHEN json_type(json_extract(body, '$.food'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.food') ->> '$.product' END, '') <> '' AND json_type(json_extract(body, '$.food'), '$.price') IS NOT NULL AND json_type(json_extract(body, '$.food'), '$.price') <> 'NULL'
UNION ALL
SELECT seq, 'beverage' AS kind, CASE WHEN json_type(json_extract(body, '$.beverage'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.beverage') ->> '$.product' END AS product, CAST(round(CASE WHEN json_type(json_extract(body, '$.beverage'), '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.beverage') ->> '$.price' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.beverage'), '$.price') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.beverage') ->> '$.price' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS price,
       TRY_CAST(coalesce(CASE WHEN json_type(json_extract(body, '$.beverage'), '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.beverage') ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.beverage'), '$.stocks') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.beverage') ->> '$.stocks' AS DECIMAL(38,10)) END, 0) AS BIGINT) AS stocks
FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addBeverage') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.beverage') = 'OBJECT' AND coalesce(CASE WHEN json_type(json_extract(body, '$.beverage'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.beverage') ->> '$.product' END, '') <> '' AND json_type(json_extract(body, '$.beverage'), '$.price') IS NOT NULL AND json_type(json_extract(body, '$.beverage'), '$.price') <> 'NULL'
UNION ALL
SELECT seq, 'inventory' AS kind, CASE WHEN json_type(json_extract(body, '$.inventory'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.inventory') ->> '$.product' END AS product, CAST(round(CASE WHEN json_type(json_extract(body, '$.inventory'), '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.inventory') ->> '$.price' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.inventory'), '$.price') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.inventory') ->> '$.price' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS price,
       TRY_CAST(coalesce(CASE WHEN json_type(json_extract(body, '$.inventory'), '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(json_extract(body, '$.inventory') ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(json_extract(body, '$.inventory'), '$.stocks') = 'VARCHAR' THEN TRY_CAST(json_extract(body, '$.inventory') ->> '$.stocks' AS DECIMAL(38,10)) END, 0) AS BIGINT) AS stocks
FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addInventory') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.inventory') = 'OBJECT' AND coalesce(CASE WHEN json_type(json_extract(body, '$.inventory'), '$.product') = 'VARCHAR' THEN json_extract(body, '$.inventory') ->> '$.product' END, '') <> ''
