-- Accepted sales from the command log: object bodies, first seq per new transaction id.
WITH msgs AS (
    SELECT DISTINCT ON (seq) seq, ts, body FROM commands
    WHERE action = 'addSales' AND json_valid(body) AND json_type(body) = 'OBJECT'
),
keyed AS (SELECT *, CASE WHEN json_type(body, '$.transactionid') = 'VARCHAR' THEN body ->> '$.transactionid' END AS tid FROM msgs)
SELECT seq, tid AS transactionid, CASE WHEN json_type(body, '$.customer') = 'VARCHAR' THEN body ->> '$.customer' END AS customer, CAST(round(CASE WHEN json_type(body, '$.total') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) WHEN json_type(body, '$.total') = 'VARCHAR' THEN TRY_CAST(body ->> '$.total' AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) AS total,
       date_trunc('second', timezone('UTC', ts)) + INTERVAL 8 HOUR AS datetime
FROM keyed k
WHERE tid IS NULL
   OR (tid NOT IN (SELECT transactionid FROM shop_sales WHERE transactionid IS NOT NULL)
       AND seq = (SELECT min(seq) FROM keyed k2 WHERE k2.tid = k.tid))
