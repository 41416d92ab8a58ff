-- Income per business day.
SELECT CAST(datetime AS DATE) AS date, coalesce(sum(total), 0) AS total_sales
FROM shop_sales WHERE datetime IS NOT NULL
GROUP BY 1
