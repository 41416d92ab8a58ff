-- Amount and count of unpaid expenses.
SELECT coalesce(sum(amount), 0) AS total_credit, count(*) AS credit_count FROM expenses WHERE credit = true
