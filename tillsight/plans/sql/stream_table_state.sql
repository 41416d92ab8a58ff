-- Final row counts of the tables kept current from the command log.
SELECT 'shop_sales' AS table_name, (SELECT count(*) FROM shop_sales) + (SELECT count(*) FROM (
WITH msgs AS (
    SELECT DISTINCT ON (seq) seq, ts, body FROM commands
    WHERE action = 'addSales' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
elements AS (
    SELECT seq, unnest(json_extract(body, '$.orders[*]')) AS e FROM msgs
    WHERE json_type(body, '$.orders') = 'ARRAY'
),
bad_baskets AS (
    SELECT DISTINCT seq FROM elements WHERE (CASE
        WHEN json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.quantity' AS BIGINT)
        WHEN json_type(e, '$.quantity') = 'DOUBLE' AND CAST(e ->> '$.quantity' AS DOUBLE) = floor(CAST(e ->> '$.quantity' AS DOUBLE))
            THEN TRY_CAST(CAST(e ->> '$.quantity' AS DOUBLE) AS BIGINT)
        WHEN json_type(e, '$.quantity') = 'VARCHAR' AND regexp_full_match(e ->> '$.quantity', '[0-9]+') THEN TRY_CAST(e ->> '$.quantity' AS BIGINT)
    END) IS NULL
),
accepted AS (
    SELECT m.* FROM msgs m
    WHERE NOT ((json_type(body, '$.total') IS NOT NULL AND json_type(body, '$.total') <> 'NULL' AND NOT (json_type(body, '$.total') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.total') = 'VARCHAR' AND TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.computer') IS NOT NULL AND json_type(body, '$.computer') <> 'NULL' AND NOT (json_type(body, '$.computer') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.computer') = 'VARCHAR' AND TRY_CAST(body ->> '$.computer' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.ps4') IS NOT NULL AND json_type(body, '$.ps4') <> 'NULL' AND NOT (json_type(body, '$.ps4') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.ps4') = 'VARCHAR' AND TRY_CAST(body ->> '$.ps4' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.subtotal') IS NOT NULL AND json_type(body, '$.subtotal') <> 'NULL' AND NOT (json_type(body, '$.subtotal') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.subtotal') = 'VARCHAR' AND TRY_CAST(body ->> '$.subtotal' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.credit') IS NOT NULL AND json_type(body, '$.credit') <> 'NULL' AND NOT (json_type(body, '$.credit') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.credit') = 'VARCHAR' AND TRY_CAST(body ->> '$.credit' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.discount') IS NOT NULL AND json_type(body, '$.discount') <> 'NULL' AND NOT (json_type(body, '$.discount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.discount') = 'VARCHAR' AND TRY_CAST(body ->> '$.discount' AS DECIMAL(38,10)) IS NOT NULL))))
      AND seq NOT IN (SELECT seq FROM bad_baskets)
),
keyed AS (
    SELECT *, CASE WHEN json_type(body, '$.transactionid') = 'VARCHAR' THEN body ->> '$.transactionid' END AS tid
    FROM accepted
),
fresh AS (
    SELECT * FROM keyed k
    WHERE tid IS NULL
       OR (tid NOT IN (SELECT transactionid FROM shop_sales WHERE transactionid IS NOT NULL)
           AND seq = (SELECT min(k2.seq) FROM keyed k2 WHERE k2.tid = k.tid))
)
SELECT seq, CASE WHEN json_type(body, '$.transactionid') = 'VARCHAR' THEN body ->> '$.transactionid' END AS transactionid, CASE WHEN json_type(body, '$.customer') = 'VARCHAR' THEN body ->> '$.customer' END AS customer,
       CAST(round(CASE WHEN json_type(body, '$.total') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) WHEN json_type(body, '$.total') = 'VARCHAR' THEN TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS total, CAST(round(CASE WHEN json_type(body, '$.computer') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.computer' AS DECIMAL(38,10)) WHEN json_type(body, '$.computer') = 'VARCHAR' THEN TRY_CAST(body ->> '$.computer' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS computer, CAST(round(CASE WHEN json_type(body, '$.ps4') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.ps4' AS DECIMAL(38,10)) WHEN json_type(body, '$.ps4') = 'VARCHAR' THEN TRY_CAST(body ->> '$.ps4' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS ps4, CAST(round(CASE WHEN json_type(body, '$.subtotal') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.subtotal' AS DECIMAL(38,10)) WHEN json_type(body, '$.subtotal') = 'VARCHAR' THEN TRY_CAST(body ->> '$.subtotal' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS subtotal, CAST(round(CASE WHEN json_type(body, '$.credit') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.credit' AS DECIMAL(38,10)) WHEN json_type(body, '$.credit') = 'VARCHAR' THEN TRY_CAST(body ->> '$.credit' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS credit, CAST(round(CASE WHEN json_type(body, '$.discount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.discount' AS DECIMAL(38,10)) WHEN json_type(body, '$.discount') = 'VARCHAR' THEN TRY_CAST(body ->> '$.discount' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS discount,
       CAST((CASE
        WHEN json_type(body, '$.qty') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(body ->> '$.qty' AS BIGINT)
        WHEN json_type(body, '$.qty') = 'DOUBLE' AND CAST(body ->> '$.qty' AS DOUBLE) = floor(CAST(body ->> '$.qty' AS DOUBLE))
            THEN TRY_CAST(CAST(body ->> '$.qty' AS DOUBLE) AS BIGINT)
        WHEN json_type(body, '$.qty') = 'VARCHAR' AND regexp_full_match(body ->> '$.qty', '[0-9]+') THEN TRY_CAST(body ->> '$.qty' AS BIGINT)
    END) AS INTEGER) AS qty,
       CASE WHEN json_type(body, '$.mode_of_payment') = 'VARCHAR' THEN body ->> '$.mode_of_payment' END AS mode_of_payment,
       CASE WHEN json_type(body, '$.student_discount') = 'BOOLEAN' THEN CAST(body ->> '$.student_discount' AS BOOLEAN) END AS student_discount,
       date_trunc('second', timezone('UTC', ts)) + INTERVAL 8 HOUR AS datetime
FROM fresh
) a) AS rows
UNION ALL
SELECT 'members', (SELECT count(*) FROM members) + (SELECT count(*) FROM (
WITH m AS (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addMember') AND json_valid(body) AND json_type(body) = 'OBJECT'),
v AS (
    SELECT *, CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS name FROM m
),
valid AS (
    SELECT * FROM v
    WHERE name IS NOT NULL AND name <> '' AND NOT (json_type(body, '$.date_joined') IS NOT NULL AND json_type(body, '$.date_joined') <> 'NULL' AND (CASE WHEN json_type(body, '$.date_joined') = 'VARCHAR' AND regexp_full_match(body ->> '$.date_joined', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.date_joined' AS TIMESTAMP) END) IS NULL) AND NOT (json_type(body, '$.last_spent') IS NOT NULL AND json_type(body, '$.last_spent') <> 'NULL' AND (CASE WHEN json_type(body, '$.last_spent') = 'VARCHAR' AND regexp_full_match(body ->> '$.last_spent', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.last_spent' AS TIMESTAMP) END) IS NULL)
),
kept AS (
    SELECT * FROM valid a
    WHERE name NOT IN (SELECT name FROM members)
      AND seq = (SELECT min(b.seq) FROM valid b WHERE b.name = a.name)
)
SELECT seq, name, CASE WHEN json_type(body, '$.date_joined') = 'VARCHAR' AND regexp_full_match(body ->> '$.date_joined', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.date_joined' AS TIMESTAMP) END AS date_joined, CASE WHEN json_type(body, '$.last_spent') = 'VARCHAR' AND regexp_full_match(body ->> '$.last_spent', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.last_spent' AS TIMESTAMP) END AS last_spent,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.total_load') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.total_load' AS DECIMAL(38,10)) WHEN json_type(body, '$.total_load') = 'VARCHAR' THEN TRY_CAST(body ->> '$.total_load' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS total_load,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.coffee') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.coffee' AS DECIMAL(38,10)) WHEN json_type(body, '$.coffee') = 'VARCHAR' THEN TRY_CAST(body ->> '$.coffee' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS coffee,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.total_spent') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.total_spent' AS DECIMAL(38,10)) WHEN json_type(body, '$.total_spent') = 'VARCHAR' THEN TRY_CAST(body ->> '$.total_spent' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS total_spent,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.current_load') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.current_load' AS DECIMAL(38,10)) WHEN json_type(body, '$.current_load') = 'VARCHAR' THEN TRY_CAST(body ->> '$.current_load' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS current_load
FROM kept
) b)
UNION ALL
SELECT 'expenses', (SELECT count(*) FROM expenses) + (SELECT count(*) FROM (
WITH m AS (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addExpenses') AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (
    SELECT *, CASE WHEN json_type(body, '$.date') = 'VARCHAR' AND regexp_full_match(body ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(body ->> '$.date' AS DATE) END AS d
    FROM m
)
SELECT seq, CASE WHEN json_type(body, '$.expense') = 'VARCHAR' THEN body ->> '$.expense' END AS expense, d AS date, strftime(d, '%Y-%m') AS month,
       CAST(round(CASE WHEN json_type(body, '$.amount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.amount' AS DECIMAL(38,10)) WHEN json_type(body, '$.amount') = 'VARCHAR' THEN TRY_CAST(body ->> '$.amount' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS amount, CASE WHEN json_type(body, '$.mode_of_payment') = 'VARCHAR' THEN body ->> '$.mode_of_payment' END AS mode_of_payment,
       CASE WHEN json_type(body, '$.paid_by') = 'VARCHAR' THEN body ->> '$.paid_by' END AS paid_by, coalesce(CASE WHEN json_type(body, '$.credit') = 'BOOLEAN' THEN CAST(body ->> '$.credit' AS BOOLEAN) END, false) AS credit
FROM d
) c)
UNION ALL
SELECT 'products', (SELECT count(*) FROM products) + (SELECT count(*) FROM (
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
) c WHERE kind = 'product')
UNION ALL
SELECT 'foods', (SELECT count(*) FROM foods) + (SELECT count(*) FROM (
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
) c WHERE kind = 'food')
UNION ALL
SELECT 'beverage', (SELECT count(*) FROM beverage) + (SELECT count(*) FROM (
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
) c WHERE kind = 'beverage')
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory) + (SELECT count(*) FROM (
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
) c WHERE kind = 'inventory')
