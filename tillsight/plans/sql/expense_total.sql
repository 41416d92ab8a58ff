-- Expense sums on the three bases.
SELECT 'all' AS basis, coalesce(sum(amount), 0) AS total FROM expenses
UNION ALL
SELECT 'not_credit', coalesce(sum(amount) FILTER (WHERE credit IS NOT TRUE), 0) FROM expenses
UNION ALL
SELECT 'settled', coalesce(sum(amount) FILTER (WHERE credit = false), 0) FROM expenses
