-- Members with totals recomputed from sales of exactly their name.
WITH t AS (SELECT customer, sum(computer) AS total_load, sum(subtotal) AS coffee,
       sum(computer) + sum(subtotal) AS total_spent, max(datetime) AS last_spent
FROM shop_sales GROUP BY customer)
SELECT m.id, m.name,
       CASE WHEN t.customer IS NOT NULL THEN t.total_load ELSE m.total_load END AS total_load,
       CASE WHEN t.customer IS NOT NULL THEN t.coffee ELSE m.coffee END AS coffee,
       CASE WHEN t.customer IS NOT NULL THEN t.total_spent ELSE m.total_spent END AS total_spent,
       CASE WHEN t.customer IS NOT NULL THEN t.last_spent ELSE m.last_spent END AS last_spent,
       t.customer IS NOT NULL AS refreshed
FROM members m LEFT JOIN t ON m.name = t.customer
