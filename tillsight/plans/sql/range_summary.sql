-- All-time income, settled expenses, net and parts (no ps4).
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(subtotal), 0) AS food_and_drinks, coalesce(sum(credit), 0) AS credit
    FROM shop_sales
), e AS (SELECT coalesce(sum(amount), 0) AS expenses FROM expenses WHERE credit = false)
SELECT income, expenses, income - expenses AS net, computer, food_and_drinks, credit FROM s, e
