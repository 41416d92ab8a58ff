-- First page of expenses: unknown credit, unpaid, paid; newest id first.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY credit DESC NULLS FIRST, id DESC) AS position, id, expense, date, amount, credit, paid_by
    FROM expenses
) p WHERE position BETWEEN 1 AND 10
