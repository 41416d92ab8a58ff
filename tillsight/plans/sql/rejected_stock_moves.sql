-- Stock movements the ledger skips, with the first failing check.
SELECT seq, item, kind, quantity,
       CASE WHEN kind IS NULL OR kind NOT IN ('set', 'add', 'use') THEN 'unknown kind'
            WHEN quantity IS NULL THEN 'missing quantity'
            ELSE 'negative quantity' END AS reject_reason
FROM stock_moves
WHERE kind IS NULL OR kind NOT IN ('set', 'add', 'use') OR quantity IS NULL OR quantity < 0
