-- Stock after the latest count message per row (counts replace stock).
SELECT 'inventory' AS kind, t.id,
       CAST(CASE WHEN e.id IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(e.o, '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.stocks') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) END AS INTEGER) ELSE t.stocks END AS INTEGER) AS stocks,
       e.id IS NOT NULL AS set
FROM inventory t LEFT JOIN (SELECT * FROM (
        SELECT seq, CASE WHEN json_type(json_extract(body, '$.inventory'), '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.inventory') ->> '$.id' AS BIGINT)
        WHEN json_type(json_extract(body, '$.inventory'), '$.id') = 'DOUBLE' AND CAST(json_extract(body, '$.inventory') ->> '$.id' AS DOUBLE) = floor(CAST(json_extract(body, '$.inventory') ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(json_extract(body, '$.inventory') ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, json_extract(body, '$.inventory') AS o
        FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addStock') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.inventory') = 'OBJECT'
    ) x WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) e ON t.id = e.id
UNION ALL
SELECT 'food' AS kind, t.id,
       CAST(CASE WHEN e.id IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(e.o, '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.stocks') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) END AS INTEGER) ELSE t.stocks END AS INTEGER) AS stocks,
       e.id IS NOT NULL AS set
FROM foods t LEFT JOIN (SELECT * FROM (
        SELECT seq, CASE WHEN json_type(json_extract(body, '$.food'), '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.food') ->> '$.id' AS BIGINT)
        WHEN json_type(json_extract(body, '$.food'), '$.id') = 'DOUBLE' AND CAST(json_extract(body, '$.food') ->> '$.id' AS DOUBLE) = floor(CAST(json_extract(body, '$.food') ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(json_extract(body, '$.food') ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, json_extract(body, '$.food') AS o
        FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addFoodStock') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.food') = 'OBJECT'
    ) x WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) e ON t.id = e.id
UNION ALL
SELECT 'beverage' AS kind, t.id,
       CAST(CASE WHEN e.id IS NOT NULL THEN TRY_CAST(CASE WHEN json_type(e.o, '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(e.o, '$.stocks') = 'VARCHAR' THEN TRY_CAST(e.o ->> '$.stocks' AS DECIMAL(38,10)) END AS INTEGER) ELSE t.stocks END AS INTEGER) AS stocks,
       e.id IS NOT NULL AS set
FROM beverage t LEFT JOIN (SELECT * FROM (
        SELECT seq, CASE WHEN json_type(json_extract(body, '$.beverage'), '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.beverage') ->> '$.id' AS BIGINT)
        WHEN json_type(json_extract(body, '$.beverage'), '$.id') = 'DOUBLE' AND CAST(json_extract(body, '$.beverage') ->> '$.id' AS DOUBLE) = floor(CAST(json_extract(body, '$.beverage') ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(json_extract(body, '$.beverage') ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, json_extract(body, '$.beverage') AS o
        FROM (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addBeverageStock') AND json_valid(body) AND json_type(body) = 'OBJECT') m WHERE json_type(body, '$.beverage') = 'OBJECT'
    ) x WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) e ON t.id = e.id
