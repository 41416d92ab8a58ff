-- The latest business day's sale-member rows, highest credit first.
SELECT row_number() OVER (ORDER BY credit DESC NULLS FIRST, sale_id DESC, member_id ASC NULLS FIRST) AS position,
       sale_id, customer, member_id, credit, total, subtotal, computer, datetime
FROM (SELECT s.id AS sale_id, s.customer, m.id AS member_id, s.credit, s.total, s.subtotal, s.computer, s.datetime
    FROM shop_sales s LEFT JOIN members m ON s.customer = m.name WHERE CAST(s.datetime AS DATE) = (SELECT max(CAST(datetime AS DATE)) FROM shop_sales)) r
