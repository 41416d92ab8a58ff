-- Monthly paid, unpaid and unknown-credit expense totals per payer.
SELECT strftime(date, '%Y-%m') AS month, paid_by,
       coalesce(sum(amount) FILTER (WHERE credit = false), 0) AS paid,
       coalesce(sum(amount) FILTER (WHERE credit = true), 0) AS unpaid,
       coalesce(sum(amount) FILTER (WHERE credit IS NULL), 0) AS unknown,
       count(*) AS expenses
FROM expenses WHERE date IS NOT NULL
GROUP BY 1, 2
