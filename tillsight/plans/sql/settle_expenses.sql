-- Expenses after the latest payment per id marks them settled.
WITH pays AS (
    SELECT seq, ts, CAST(body ->> '$.id' AS BIGINT) AS id,
           CASE WHEN json_type(body, '$.settled_by') = 'VARCHAR' THEN body ->> '$.settled_by' END AS settled_by
    FROM (SELECT DISTINCT ON (seq) * FROM commands) c
    WHERE action = 'payExpense' AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.id') IN ('UBIGINT', 'BIGINT')
),
latest AS (SELECT id, arg_max(settled_by, seq) AS settled_by, arg_max(ts, seq) AS ts FROM pays GROUP BY id)
SELECT e.id,
       CASE WHEN l.id IS NOT NULL THEN false ELSE e.credit END AS credit,
       CASE WHEN l.id IS NOT NULL THEN l.settled_by ELSE e.settled_by END AS settled_by,
       CASE WHEN l.id IS NOT NULL THEN l.ts ELSE e.date_settled END AS date_settled,
       l.id IS NOT NULL AS paid
FROM expenses e LEFT JOIN latest l ON e.id = l.id
