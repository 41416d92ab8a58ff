-- Earliest stored sale time.
SELECT min(datetime) AS first_sale FROM shop_sales
