-- Five all-time sums.
SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
       coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
       coalesce(sum(subtotal), 0) AS food_and_drinks
FROM shop_sales
