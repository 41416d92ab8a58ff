-- Top ten products by total basket quantity.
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
)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, product ASC) AS INTEGER) AS rank,
       product, total_quantity
FROM (
    SELECT product, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM lines WHERE product IS NOT NULL AND quantity IS NOT NULL
    GROUP BY product
) q
ORDER BY total_quantity DESC, product ASC
LIMIT 10
