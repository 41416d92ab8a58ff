-- All expenses by credit then newest id, with the outstanding credit.
SELECT row_number() OVER (ORDER BY credit DESC NULLS FIRST, id DESC) AS position, id, expense, date, amount, credit, paid_by,
       (SELECT coalesce(sum(amount) FILTER (WHERE credit = true), 0) FROM expenses) AS outstanding
FROM expenses
