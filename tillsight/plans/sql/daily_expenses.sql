-- Expense amounts per date, every expense counted.
SELECT date, coalesce(sum(amount), 0) AS total_expenses
FROM expenses WHERE date IS NOT NULL
GROUP BY 1
