-- Total amount and unpaid amount of all expenses.
SELECT coalesce(sum(amount), 0) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE credit = true), 0) AS total_credit
FROM expenses
