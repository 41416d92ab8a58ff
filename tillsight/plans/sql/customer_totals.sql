-- Lifetime spend and last visit per exact customer name.
SELECT customer, sum(computer) AS total_load, sum(subtotal) AS coffee,
       sum(computer) + sum(subtotal) AS total_spent, max(datetime) AS last_spent
FROM shop_sales GROUP BY customer
