-- The busiest customer's sums on the latest business day.
WITH day AS (SELECT (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AS d),
who AS (
    SELECT customer AS name FROM shop_sales, day
    WHERE CAST(datetime AS DATE) = day.d AND customer IS NOT NULL
    GROUP BY customer ORDER BY count(*) DESC, customer ASC LIMIT 1
)
SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
       coalesce(sum(subtotal), 0) AS food_and_drinks, coalesce(sum(credit), 0) AS credit
FROM shop_sales, day, who
WHERE CAST(datetime AS DATE) = day.d AND customer = who.name
