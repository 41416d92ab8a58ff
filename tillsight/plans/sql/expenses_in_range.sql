-- All expenses, newest date first.
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position,
       id, expense, date, amount, credit, paid_by
FROM expenses
