-- The owner's dashboard as one long table of sections.
SELECT 'top_products_today' AS section, CAST(rank AS BIGINT) AS position, product AS label,
       CAST(total_quantity AS BIGINT) AS quantity, CAST(NULL AS DECIMAL(20,2)) AS amount1, CAST(NULL AS DECIMAL(20,2)) AS amount2, CAST(NULL AS DECIMAL(20,2)) AS amount3,
       CAST(NULL AS DATE) AS date, CAST(NULL AS TIMESTAMP) AS at
FROM (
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
    FROM lines
    WHERE product IS NOT NULL AND quantity IS NOT NULL AND CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
    GROUP BY product
) q
ORDER BY total_quantity DESC, product ASC
LIMIT 10
) a
UNION ALL
SELECT 'top_products', CAST(rank AS BIGINT), product, CAST(total_quantity AS BIGINT), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DATE), CAST(NULL AS TIMESTAMP)
FROM (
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
) b
UNION ALL
SELECT 'daily_profit', CAST(NULL AS BIGINT), CAST(date AS VARCHAR), CAST(NULL AS BIGINT), total_sales, total_expenses, net, date, CAST(NULL AS TIMESTAMP)
FROM (
WITH daily AS (
    SELECT s.date, s.total_sales, coalesce(e.total_expenses, 0) AS total_expenses,
           s.total_sales - coalesce(e.total_expenses, 0) AS net
    FROM (SELECT CAST(datetime AS DATE) AS date, coalesce(sum(total), 0) AS total_sales
          FROM shop_sales WHERE datetime IS NOT NULL GROUP BY 1) s
    LEFT JOIN (SELECT date, coalesce(sum(amount), 0) AS total_expenses
               FROM expenses WHERE date IS NOT NULL GROUP BY 1) e ON s.date = e.date
    WHERE s.total_sales > 0
)
SELECT date, total_sales, total_expenses, net FROM daily
) c
UNION ALL
SELECT which || '_day', CAST(1 AS BIGINT), CAST(date AS VARCHAR), CAST(NULL AS BIGINT), total_sales, total_expenses, net, date, CAST(NULL AS TIMESTAMP)
FROM (
WITH daily AS (
    SELECT s.date, s.total_sales, coalesce(e.total_expenses, 0) AS total_expenses,
           s.total_sales - coalesce(e.total_expenses, 0) AS net
    FROM (SELECT CAST(datetime AS DATE) AS date, coalesce(sum(total), 0) AS total_sales
          FROM shop_sales WHERE datetime IS NOT NULL GROUP BY 1) s
    LEFT JOIN (SELECT date, coalesce(sum(amount), 0) AS total_expenses
               FROM expenses WHERE date IS NOT NULL GROUP BY 1) e ON s.date = e.date
    WHERE s.total_sales > 0
)
SELECT * FROM (
    SELECT 'best' AS which, date, total_sales, total_expenses, net FROM daily
    ORDER BY total_sales DESC, date ASC LIMIT 1
)
UNION ALL
SELECT * FROM (
    SELECT 'worst' AS which, date, total_sales, total_expenses, net FROM daily
    ORDER BY total_sales ASC, date DESC LIMIT 1
)
) d
UNION ALL
SELECT 'top_spenders', CAST(rank AS BIGINT), customer, CAST(NULL AS BIGINT), total, subtotal, computer, CAST(NULL AS DATE), CAST(NULL AS TIMESTAMP)
FROM (
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS FIRST, customer ASC NULLS FIRST) AS INTEGER) AS rank,
       customer, total, subtotal, computer
FROM (
    SELECT customer, sum(total) AS total, sum(subtotal) AS subtotal, sum(computer) AS computer
    FROM shop_sales 
    GROUP BY customer
) s
ORDER BY total DESC NULLS FIRST, customer ASC NULLS FIRST
LIMIT 10
) e
UNION ALL
SELECT 'member_totals', id, name, CAST(NULL AS BIGINT), total_load, coffee, total_spent, CAST(NULL AS DATE), last_spent
FROM (
WITH t AS (SELECT customer, sum(computer) AS total_load, sum(subtotal) AS coffee,
       sum(computer) + sum(subtotal) AS total_spent, max(datetime) AS last_spent
FROM shop_sales GROUP BY customer)
SELECT m.id, m.name,
       CASE WHEN t.customer IS NOT NULL THEN t.total_load ELSE m.total_load END AS total_load,
       CASE WHEN t.customer IS NOT NULL THEN t.coffee ELSE m.coffee END AS coffee,
       CASE WHEN t.customer IS NOT NULL THEN t.total_spent ELSE m.total_spent END AS total_spent,
       CASE WHEN t.customer IS NOT NULL THEN t.last_spent ELSE m.last_spent END AS last_spent,
       t.customer IS NOT NULL AS refreshed
FROM members m LEFT JOIN t ON m.name = t.customer
) f WHERE refreshed
UNION ALL
SELECT 'first_sale', CAST(1 AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DECIMAL(20,2)), CAST(NULL AS DATE), first_sale
FROM (
SELECT min(datetime) AS first_sale FROM shop_sales
) g
