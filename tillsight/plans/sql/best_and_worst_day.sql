-- Highest-sales day (earliest on ties) and lowest-sales day (latest on ties).
WITH daily AS (
    SELECT s.date, s.total_sales, coalesce(e.total_expenses, 0) AS total_expenses,
           s.total_sales - coalesce(e.total_expenses, 0) AS net
    FROM (SELECT CAST(datetime AS DATE) AS date, coalesce(sum(total), 0) AS total_sales
          FROM shop_sales WHERE datetime IS NOT NULL GROUP BY 1) s
    LEFT JOIN (SELECT date, coalesce(sum(amount), 0) AS total_expenses
               FROM expenses WHERE date IS NOT NULL GROUP BY 1) e ON s.date = e.date
    WHERE s.total_sales > 0
)
SELECT * FROM (
    SELECT 'best' AS which, date, total_sales, total_expenses, net FROM daily
    ORDER BY total_sales DESC, date ASC LIMIT 1
)
UNION ALL
SELECT * FROM (
    SELECT 'worst' AS which, date, total_sales, total_expenses, net FROM daily
    ORDER BY total_sales ASC, date DESC LIMIT 1
)
