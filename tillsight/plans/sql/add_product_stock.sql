-- Product stock after adding every receipt (no floor).
WITH m AS (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addProductStocks') AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT CASE WHEN json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(body ->> '$.id' AS BIGINT)
        WHEN json_type(body, '$.id') = 'DOUBLE' AND CAST(body ->> '$.id' AS DOUBLE) = floor(CAST(body ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(body ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, CASE WHEN json_type(body, '$.stocks') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.stocks' AS DECIMAL(38,10)) WHEN json_type(body, '$.stocks') = 'VARCHAR' THEN TRY_CAST(body ->> '$.stocks' AS DECIMAL(38,10)) END AS stocks FROM m),
got AS (SELECT id, sum(stocks) AS received FROM r WHERE id IS NOT NULL GROUP BY id)
SELECT p.id, p.product, CAST(p.stocks + coalesce(g.received, 0) AS DECIMAL(20,2)) AS stocks,
       CAST(coalesce(g.received, 0) AS BIGINT) AS received
FROM products p LEFT JOIN got g ON p.id = g.id
