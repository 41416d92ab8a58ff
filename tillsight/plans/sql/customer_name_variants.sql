-- Sales customer spellings that match no member exactly but match one after lower() and trim().
WITH per_name AS (
    SELECT customer, count(*) AS sales, coalesce(sum(total), 0) AS income
    FROM shop_sales WHERE customer IS NOT NULL GROUP BY customer
),
by_key AS (
    SELECT lower(trim(name)) AS k, arg_min(id, id) AS member_id, arg_min(name, id) AS member_name
    FROM members GROUP BY 1
)
SELECT p.customer, b.member_id, b.member_name, p.sales, p.income
FROM per_name p JOIN by_key b ON lower(trim(p.customer)) = b.k
WHERE p.customer NOT IN (SELECT name FROM members)
