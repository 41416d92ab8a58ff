-- Transaction ids stored on two or more sales.
SELECT transactionid, count(*) AS sales, min(id) AS first_id, max(id) AS last_id
FROM shop_sales WHERE transactionid IS NOT NULL
GROUP BY transactionid HAVING count(*) >= 2
