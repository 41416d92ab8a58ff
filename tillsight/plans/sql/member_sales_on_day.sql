-- The busiest customer's sales on the latest business day, newest id first.
WITH day AS (SELECT (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AS d),
who AS (
    SELECT customer AS name FROM shop_sales, day
    WHERE CAST(datetime AS DATE) = day.d AND customer IS NOT NULL
    GROUP BY customer ORDER BY count(*) DESC, customer ASC LIMIT 1
)
SELECT id, customer, total, computer, subtotal, credit, datetime,
       CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position
FROM shop_sales, day, who
WHERE CAST(datetime AS DATE) = day.d AND customer = who.name
