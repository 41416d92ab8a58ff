-- Top ten customers by summed sale total.
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS FIRST, customer ASC NULLS FIRST) AS INTEGER) AS rank,
       customer, total, subtotal, computer
FROM (
    SELECT customer, sum(total) AS total, sum(subtotal) AS subtotal, sum(computer) AS computer
    FROM shop_sales 
    GROUP BY customer
) s
ORDER BY total DESC NULLS FIRST, customer ASC NULLS FIRST
LIMIT 10
