-- Sales and expense totals per day that has either.
WITH s AS (SELECT CAST(datetime AS DATE) AS date, coalesce(sum(total), 0) AS total_sales
           FROM shop_sales WHERE datetime IS NOT NULL GROUP BY 1),
     e AS (SELECT date, coalesce(sum(amount), 0) AS total_expenses
           FROM expenses WHERE date IS NOT NULL GROUP BY 1)
SELECT coalesce(s.date, e.date) AS date, coalesce(s.total_sales, 0) AS total_sales,
       coalesce(e.total_expenses, 0) AS total_expenses
FROM s FULL OUTER JOIN e ON s.date = e.date
