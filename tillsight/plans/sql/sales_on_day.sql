-- The latest business day's sales, newest id first.
SELECT id, customer, total, credit, mode_of_payment, datetime,
       CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position
FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
