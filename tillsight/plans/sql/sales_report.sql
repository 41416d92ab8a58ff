-- The sales report screen as one long table of sections.
SELECT 'page' AS section, CAST(position AS BIGINT) AS position, sale_id, customer, member_id, credit, total,
       subtotal, computer, datetime, CAST(NULL AS VARCHAR) AS metric, CAST(NULL AS DECIMAL(38,2)) AS value
FROM (
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY credit DESC NULLS FIRST, sale_id DESC, member_id ASC NULLS FIRST) AS position,
           sale_id, customer, member_id, credit, total, subtotal, computer, datetime
    FROM (SELECT s.id AS sale_id, s.customer, m.id AS member_id, s.credit, s.total, s.subtotal, s.computer, s.datetime
    FROM shop_sales s LEFT JOIN members m ON s.customer = m.name) r
) p WHERE position BETWEEN 1 AND 10
) a
UNION ALL
SELECT 'day_listing', CAST(position AS BIGINT), sale_id, customer, member_id, credit, total, subtotal,
       computer, datetime, CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(38,2))
FROM (
SELECT row_number() OVER (ORDER BY credit DESC NULLS FIRST, sale_id DESC, member_id ASC NULLS FIRST) AS position,
       sale_id, customer, member_id, credit, total, subtotal, computer, datetime
FROM (SELECT s.id AS sale_id, s.customer, m.id AS member_id, s.credit, s.total, s.subtotal, s.computer, s.datetime
    FROM shop_sales s LEFT JOIN members m ON s.customer = m.name WHERE CAST(s.datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)) r
) b
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'income' AS metric, CAST(income AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'expenses' AS metric, CAST(expenses AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'net' AS metric, CAST(net AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'computer' AS metric, CAST(computer AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'ps4' AS metric, CAST(ps4 AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'food_and_drinks' AS metric, CAST(food_and_drinks AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'credit' AS metric, CAST(credit AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'cash' AS metric, CAST(cash AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'day_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'gcash' AS metric, CAST(gcash AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'income' AS metric, CAST(income AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'credit' AS metric, CAST(credit AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'computer' AS metric, CAST(computer AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'ps4' AS metric, CAST(ps4 AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'food_and_drinks' AS metric, CAST(food_and_drinks AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'expenses' AS metric, CAST(expenses AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'net' AS metric, CAST(net AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'overall_summary' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'records' AS metric, CAST(records AS DECIMAL(38,2)) AS value FROM (
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
) x
UNION ALL
SELECT 'page_info' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'records' AS metric, CAST(records AS DECIMAL(38,2)) AS value FROM (SELECT count(*) AS records, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages, 1 AS page FROM shop_sales) x
UNION ALL
SELECT 'page_info' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'pages' AS metric, CAST(pages AS DECIMAL(38,2)) AS value FROM (SELECT count(*) AS records, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages, 1 AS page FROM shop_sales) x
UNION ALL
SELECT 'page_info' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'page' AS metric, CAST(page AS DECIMAL(38,2)) AS value FROM (SELECT count(*) AS records, CAST(ceil(count(*) / 10.0) AS BIGINT) AS pages, 1 AS page FROM shop_sales) x
UNION ALL
SELECT 'credit_count' AS section, CAST(NULL AS BIGINT) AS position, CAST(NULL AS BIGINT) AS sale_id, CAST(NULL AS VARCHAR) AS customer, CAST(NULL AS BIGINT) AS member_id, CAST(NULL AS DECIMAL(10,2)) AS credit, CAST(NULL AS DECIMAL(10,2)) AS total, CAST(NULL AS DECIMAL(10,2)) AS subtotal, CAST(NULL AS DECIMAL(10,2)) AS computer, CAST(NULL AS TIMESTAMP) AS datetime, 'credit_count' AS metric, CAST(credit_count AS DECIMAL(38,2)) AS value FROM (
SELECT count(*) FILTER (WHERE credit IS NOT NULL AND credit <> 0) AS credit_count FROM shop_sales
) x
