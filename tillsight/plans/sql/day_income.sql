-- The latest business day's income overall, cash and gcash.
SELECT coalesce(sum(total), 0) AS income,
       coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
       coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
