-- Members whose stored totals differ from recomputed ones.
WITH t AS (SELECT customer, sum(computer) AS total_load, sum(subtotal) AS coffee,
       sum(computer) + sum(subtotal) AS total_spent, max(datetime) AS last_spent
FROM shop_sales GROUP BY customer)
SELECT m.id, m.name, m.total_spent AS stored_total_spent, t.total_spent AS new_total_spent,
       m.last_spent AS stored_last_spent, t.last_spent AS new_last_spent
FROM members m JOIN t ON m.name = t.customer
WHERE m.total_load IS DISTINCT FROM t.total_load OR m.coffee IS DISTINCT FROM t.coffee
   OR m.total_spent IS DISTINCT FROM t.total_spent OR m.last_spent IS DISTINCT FROM t.last_spent
