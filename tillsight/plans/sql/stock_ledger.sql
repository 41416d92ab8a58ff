-- Stock after each valid movement, folded one movement at a time.
WITH RECURSIVE opening AS (
    SELECT product AS item, coalesce(arg_min(stocks, id), 0) AS opening
    FROM inventory WHERE product IS NOT NULL GROUP BY product
),
moves AS (
    SELECT seq, item, kind, quantity, row_number() OVER (PARTITION BY item ORDER BY seq) AS n
    FROM stock_moves
    WHERE kind IN ('set', 'add', 'use') AND quantity IS NOT NULL AND quantity >= 0
),
fold AS (
    SELECT m.item, m.n, m.seq,
           CAST(CASE m.kind WHEN 'set' THEN m.quantity WHEN 'add' THEN coalesce(o.opening, 0) + m.quantity
                ELSE greatest(coalesce(o.opening, 0) - m.quantity, 0) END AS BIGINT) AS stock
    FROM moves m LEFT JOIN opening o ON m.item = o.item WHERE m.n = 1
    UNION ALL
    SELECT m.item, m.n, m.seq,
           CAST(CASE m.kind WHEN 'set' THEN m.quantity WHEN 'add' THEN f.stock + m.quantity
                ELSE greatest(f.stock - m.quantity, 0) END AS BIGINT)
    FROM fold f JOIN moves m ON m.item IS NOT DISTINCT FROM f.item AND m.n = f.n + 1
)
SELECT seq, item, stock AS stock_after FROM fold
