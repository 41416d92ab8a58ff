-- Sales after the latest updateSales edit per id overwrites its fields.
WITH m AS (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('updateSales') AND json_valid(body) AND json_type(body) = 'OBJECT'),
edits AS (
    SELECT CASE WHEN json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(body ->> '$.id' AS BIGINT)
        WHEN json_type(body, '$.id') = 'DOUBLE' AND CAST(body ->> '$.id' AS DOUBLE) = floor(CAST(body ->> '$.id' AS DOUBLE))
            THEN TRY_CAST(CAST(body ->> '$.id' AS DOUBLE) AS BIGINT) END AS id, seq,
           CASE WHEN json_type(body, '$.transactionid') = 'VARCHAR' THEN body ->> '$.transactionid' END AS transactionid, CASE WHEN json_type(body, '$.customer') = 'VARCHAR' THEN body ->> '$.customer' END AS customer,
           CAST(round(CASE WHEN json_type(body, '$.total') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) WHEN json_type(body, '$.total') = 'VARCHAR' THEN TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS total, CAST(round(CASE WHEN json_type(body, '$.computer') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.computer' AS DECIMAL(38,10)) WHEN json_type(body, '$.computer') = 'VARCHAR' THEN TRY_CAST(body ->> '$.computer' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS computer,
           CAST(round(CASE WHEN json_type(body, '$.subtotal') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.subtotal' AS DECIMAL(38,10)) WHEN json_type(body, '$.subtotal') = 'VARCHAR' THEN TRY_CAST(body ->> '$.subtotal' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS subtotal, CAST(round(CASE WHEN json_type(body, '$.credit') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.credit' AS DECIMAL(38,10)) WHEN json_type(body, '$.credit') = 'VARCHAR' THEN TRY_CAST(body ->> '$.credit' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS credit,
           CASE WHEN json_type(body, '$.datetime') = 'VARCHAR' AND regexp_full_match(body ->> '$.datetime', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.datetime' AS TIMESTAMP) END AS datetime
    FROM m
),
latest AS (SELECT * FROM edits WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT s.id, CASE WHEN e.id IS NOT NULL THEN e.transactionid ELSE s.transactionid END AS transactionid, CASE WHEN e.id IS NOT NULL THEN e.customer ELSE s.customer END AS customer,
       CASE WHEN e.id IS NOT NULL THEN e.total ELSE s.total END AS total,
       CASE WHEN e.id IS NOT NULL THEN e.computer ELSE s.computer END AS computer,
       s.ps4,
       CASE WHEN e.id IS NOT NULL THEN e.subtotal ELSE s.subtotal END AS subtotal,
       CASE WHEN e.id IS NOT NULL THEN e.credit ELSE s.credit END AS credit,
       CASE WHEN e.id IS NOT NULL THEN e.datetime ELSE s.datetime END AS datetime,
       e.id IS NOT NULL AS amended
FROM shop_sales s LEFT JOIN latest e ON s.id = e.id
