-- All sales with member ids, newest first.
SELECT s.id AS sale_id, s.customer, s.qty, s.datetime, s.computer, s.credit, s.total, s.subtotal,
       m.id AS member_id,
       CAST(row_number() OVER (ORDER BY s.datetime DESC NULLS LAST, s.id DESC, m.id ASC NULLS FIRST) AS INTEGER) AS position
FROM shop_sales s LEFT JOIN members m ON s.customer = m.name
