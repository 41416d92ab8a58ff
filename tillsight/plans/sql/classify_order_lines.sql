-- Every basket line flagged against the three catalogs.
WITH lines AS (
    SELECT id, datetime, line_no,
           e ->> '$.product' AS product,
           CASE
               WHEN json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e ->> '$.quantity' AS BIGINT)
               WHEN json_type(e, '$.quantity') = 'DOUBLE'
                    AND CAST(e ->> '$.quantity' AS DOUBLE) = floor(CAST(e ->> '$.quantity' AS DOUBLE))
                   THEN TRY_CAST(CAST(e ->> '$.quantity' AS DOUBLE) AS BIGINT)
               WHEN json_type(e, '$.quantity') = 'VARCHAR' AND regexp_full_match(e ->> '$.quantity', '[0-9]+')
                   THEN TRY_CAST(e ->> '$.quantity' AS BIGINT)
           END AS quantity
    FROM (
        SELECT id, datetime, unnest(els) AS e, generate_subscripts(els, 1) AS line_no
        FROM (
            SELECT id, datetime, json_extract(orders_json, '$[*]') AS els
            FROM shop_sales
            WHERE json_valid(orders_json) AND json_type(orders_json) = 'ARRAY'
        ) arrays
    ) elements
    WHERE json_type(e) = 'OBJECT'
), flags AS (
    SELECT product, bool_or(barista) AS barista, bool_or(utensils) AS utensils, bool_or(beverage) AS beverage
    FROM (
        SELECT product, coalesce(barista, false) AS barista, false AS utensils, false AS beverage FROM products
        UNION ALL SELECT product, false, coalesce(utensils, false), false FROM foods
        UNION ALL SELECT product, false, false, true FROM beverage
    ) c WHERE product IS NOT NULL GROUP BY product
),
classified AS (
    SELECT l.id, CAST(l.line_no AS INTEGER) AS line_no, l.product, l.quantity,
           coalesce(f.barista, false) AS barista, coalesce(f.utensils, false) AS utensils,
           coalesce(f.beverage, false) AS beverage
    FROM lines l LEFT JOIN flags f ON l.product = f.product
    WHERE l.product IS NOT NULL
)
SELECT * FROM classified
