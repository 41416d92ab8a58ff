-- Catalog rows after the latest edit message per row.
SELECT 'product' AS kind, t.id, CASE WHEN e.id IS NOT NULL THEN CASE WHEN json_type(e.o, '$.product') = 'VARCHAR' THEN e.o ->> '$.product' END ELSE t.product END AS product,
       CASE WHEN e.id IS NOT NULL THEN CAST(round(CASE WHEN json_type(e.o, '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.price' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.price') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.price' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) ELSE t.price END AS price,
       CAST(t.stocks AS DECIMAL(20,2)) AS stocks, e.id IS NOT NULL AS edited
FROM products t LEFT JOIN (SELECT * FROM (
        SELECT seq, CASE WHEN json_type(json_extract(body, '$.product'), '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.product') ->> '$.id' AS BIGINT)
        WHEN json_type(json_extract(body, '$.product'), '$.id') = 'DOUBLE' AND CAST(json_extract(body, '$.product') ->> '$.id' AS DOUBLE) = floor(CAST(json_extract(body, '$.product') ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(json_extract(body, '$.product') ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, json_extract(body, '$.product') AS o
        FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('editProduct') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.product') = 'OBJECT'
    ) x WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) e ON t.id = e.id
UNION ALL
SELECT 'food', t.id, CASE WHEN e.id IS NOT NULL THEN CASE WHEN json_type(e.o, '$.product') = 'VARCHAR' THEN e.o ->> '$.product' END ELSE t.product END,
       CASE WHEN e.id IS NOT NULL THEN CAST(round(CASE WHEN json_type(e.o, '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.price' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.price') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.price' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) ELSE t.price END,
       CAST(CASE WHEN e.id IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(e.o, '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.stocks') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) END AS INTEGER) ELSE t.stocks END AS DECIMAL(20,2)), e.id IS NOT NULL
FROM foods t LEFT JOIN (SELECT * FROM (
        SELECT seq, CASE WHEN json_type(json_extract(body, '$.product'), '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.product') ->> '$.id' AS BIGINT)
        WHEN json_type(json_extract(body, '$.product'), '$.id') = 'DOUBLE' AND CAST(json_extract(body, '$.product') ->> '$.id' AS DOUBLE) = floor(CAST(json_extract(body, '$.product') ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(json_extract(body, '$.product') ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, json_extract(body, '$.product') AS o
        FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('editFood') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.product') = 'OBJECT'
    ) x WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) e ON t.id = e.id
UNION ALL
SELECT 'beverage', t.id, CASE WHEN e.id IS NOT NULL THEN CASE WHEN json_type(e.o, '$.product') = 'VARCHAR' THEN e.o ->> '$.product' END ELSE t.product END,
       CASE WHEN e.id IS NOT NULL THEN CAST(round(CASE WHEN json_type(e.o, '$.price') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.price' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.price') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.price' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) ELSE t.price END,
       CAST(CASE WHEN e.id IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(e.o, '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.stocks') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) END AS INTEGER) ELSE t.stocks END AS DECIMAL(20,2)), e.id IS NOT NULL
FROM beverage t LEFT JOIN (SELECT * FROM (
        SELECT seq, CASE WHEN json_type(json_extract(body, '$.beverage'), '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.beverage') ->> '$.id' AS BIGINT)
        WHEN json_type(json_extract(body, '$.beverage'), '$.id') = 'DOUBLE' AND CAST(json_extract(body, '$.beverage') ->> '$.id' AS DOUBLE) = floor(CAST(json_extract(body, '$.beverage') ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(json_extract(body, '$.beverage') ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, json_extract(body, '$.beverage') AS o
        FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('editBeverage') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.beverage') = 'OBJECT'
    ) x WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) e ON t.id = e.id
