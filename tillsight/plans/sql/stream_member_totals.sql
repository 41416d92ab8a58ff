-- Lifetime totals of members with at least one sale of exactly their name.
WITH t AS (
    SELECT customer, sum(computer) AS total_load, sum(subtotal) AS coffee,
           sum(computer) + sum(subtotal) AS total_spent, max(datetime) AS last_spent
    FROM shop_sales WHERE customer IS NOT NULL GROUP BY customer
)
SELECT m.id, m.name, t.total_load, t.coffee, t.total_spent, t.last_spent
FROM members m JOIN t ON m.name = t.customer
