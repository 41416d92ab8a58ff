-- All-time income, parts, settled expenses, net and count.
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(credit), 0) AS credit,
           coalesce(sum(computer), 0) AS computer, coalesce(sum(ps4), 0) AS ps4,
           coalesce(sum(subtotal), 0) AS food_and_drinks, count(*) AS records
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, credit, computer, ps4, food_and_drinks, expenses, income - expenses AS net, records
FROM s, e
