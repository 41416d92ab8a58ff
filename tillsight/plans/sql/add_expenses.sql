-- addExpenses messages as expense rows with defaults.
WITH m AS (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addExpenses') AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (
    SELECT *, CASE WHEN json_type(body, '$.date') = 'VARCHAR' AND regexp_full_match(body ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(body ->> '$.date' AS DATE) END AS d
    FROM m
)
SELECT seq, CASE WHEN json_type(body, '$.expense') = 'VARCHAR' THEN body ->> '$.expense' END AS expense, d AS date, strftime(d, '%Y-%m') AS month,
       CAST(round(CASE WHEN json_type(body, '$.amount') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.amount' AS DECIMAL(38,10)) WHEN json_type(body, '$.amount') = 'VARCHAR' THEN TRY_CAST(body ->> '$.amount' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS amount, CASE WHEN json_type(body, '$.mode_of_payment') = 'VARCHAR' THEN body ->> '$.mode_of_payment' END AS mode_of_payment,
       CASE WHEN json_type(body, '$.paid_by') = 'VARCHAR' THEN body ->> '$.paid_by' END AS paid_by, coalesce(CASE WHEN json_type(body, '$.credit') = 'BOOLEAN' THEN CAST(body ->> '$.credit' AS BOOLEAN) END, false) AS credit
FROM d
