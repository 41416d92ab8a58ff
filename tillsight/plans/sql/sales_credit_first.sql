-- All sales, positive credit first, then newest id.
SELECT row_number() OVER (ORDER BY CASE WHEN credit > 0 THEN 0 ELSE 1 END, id DESC) AS position,
       id, customer, credit, total
FROM shop_sales
