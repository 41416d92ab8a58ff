-- addSales messages that ingestion quarantines, with the first failing check.
WITH all_msgs AS (
    SELECT DISTINCT ON (seq) seq, body FROM commands WHERE action = 'addSales'
),
msgs AS (SELECT * FROM all_msgs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
elements AS (
    SELECT seq, unnest(json_extract(body, '$.orders[*]')) AS e FROM msgs
    WHERE json_type(body, '$.orders') = 'ARRAY'
),
bad_baskets AS (SELECT DISTINCT seq FROM elements WHERE (CASE
        WHEN json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.quantity' AS BIGINT)
        WHEN json_type(e, '$.quantity') = 'DOUBLE' AND CAST(e ->> '$.quantity' AS DOUBLE) = floor(CAST(e ->> '$.quantity' AS DOUBLE))
            THEN TRY_CAST(CAST(e ->> '$.quantity' AS DOUBLE) AS BIGINT)
        WHEN json_type(e, '$.quantity') = 'VARCHAR' AND regexp_full_match(e ->> '$.quantity', '[0-9]+') THEN TRY_CAST(e ->> '$.quantity' AS BIGINT)
    END) IS NULL),
bad_amounts AS (SELECT seq FROM msgs WHERE (json_type(body, '$.total') IS NOT NULL AND json_type(body, '$.total') <> 'NULL' AND NOT (json_type(body, '$.total') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.total') = 'VARCHAR' AND TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.computer') IS NOT NULL AND json_type(body, '$.computer') <> 'NULL' AND NOT (json_type(body, '$.computer') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.computer') = 'VARCHAR' AND TRY_CAST(body ->> '$.computer' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.ps4') IS NOT NULL AND json_type(body, '$.ps4') <> 'NULL' AND NOT (json_type(body, '$.ps4') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.ps4') = 'VARCHAR' AND TRY_CAST(body ->> '$.ps4' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.subtotal') IS NOT NULL AND json_type(body, '$.subtotal') <> 'NULL' AND NOT (json_type(body, '$.subtotal') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.subtotal') = 'VARCHAR' AND TRY_CAST(body ->> '$.subtotal' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.credit') IS NOT NULL AND json_type(body, '$.credit') <> 'NULL' AND NOT (json_type(body, '$.credit') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.credit') = 'VARCHAR' AND TRY_CAST(body ->> '$.credit' AS DECIMAL(38,10)) IS NOT NULL))) OR (json_type(body, '$.discount') IS NOT NULL AND json_type(body, '$.discount') <> 'NULL' AND NOT (json_type(body, '$.discount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') OR (json_type(body, '$.discount') = 'VARCHAR' AND TRY_CAST(body ->> '$.discount' AS DECIMAL(38,10)) IS NOT NULL))))
SELECT seq,
       CASE WHEN seq NOT IN (SELECT seq FROM msgs) THEN 'body is not a JSON object'
            WHEN seq IN (SELECT seq FROM bad_amounts) THEN 'amount is not a number'
            ELSE 'basket quantity is not a whole number' END AS reject_reason
FROM all_msgs
WHERE seq NOT IN (SELECT seq FROM msgs)
   OR seq IN (SELECT seq FROM bad_amounts)
   OR seq IN (SELECT seq FROM bad_baskets)
