-- End-of-day report for the latest business day.
WITH s AS (
    SELECT coalesce(sum(total), 0) AS income, coalesce(sum(computer), 0) AS computer,
           coalesce(sum(ps4), 0) AS ps4, coalesce(sum(subtotal), 0) AS food_and_drinks,
           coalesce(sum(credit), 0) AS credit,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'cash'), 0) AS cash,
           coalesce(sum(total) FILTER (WHERE mode_of_payment = 'gcash'), 0) AS gcash
    FROM shop_sales WHERE CAST(datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)
), e AS (
    SELECT coalesce(sum(amount), 0) AS expenses FROM expenses
    WHERE date = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales) AND credit IS NOT TRUE
)
SELECT income, expenses, income - expenses AS net, computer, ps4, food_and_drinks, credit, cash, gcash
FROM s, e
