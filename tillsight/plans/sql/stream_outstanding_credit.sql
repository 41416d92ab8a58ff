-- Unpaid total and count after the log's added expenses and payments.
WITH msgs AS (
    SELECT DISTINCT ON (seq) seq, action, body FROM commands
    WHERE action IN ('addExpenses', 'payExpense') AND json_valid(body) AND json_type(body) = 'OBJECT'
),
paid AS (
    SELECT DISTINCT CAST(body ->> '$.id' AS BIGINT) AS id FROM msgs
    WHERE action = 'payExpense' AND json_type(body, '$.id') IN ('UBIGINT', 'BIGINT')
),
rows AS (
    SELECT amount, CASE WHEN id IN (SELECT id FROM paid) THEN false ELSE credit END AS credit FROM expenses
    UNION ALL
    SELECT CAST(round(CASE WHEN json_type(body, '$.amount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.amount' AS DECIMAL(38,10)) WHEN json_type(body, '$.amount') = 'VARCHAR' THEN TRY_CAST(body ->> '$.amount' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)), coalesce(json_type(body, '$.credit') = 'BOOLEAN' AND CAST(body ->> '$.credit' AS BOOLEAN), false)
    FROM msgs WHERE action = 'addExpenses'
)
SELECT coalesce(sum(amount), 0) AS total_credit, count(*) AS credit_count FROM rows WHERE credit = true
