-- Sales and income per business day and exact payment mode.
SELECT CAST(datetime AS DATE) AS date, mode_of_payment, count(*) AS sales, coalesce(sum(total), 0) AS income
FROM shop_sales WHERE datetime IS NOT NULL
GROUP BY 1, 2
