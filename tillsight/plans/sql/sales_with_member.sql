-- Every sale with the id of each member of exactly its name.
SELECT s.id AS sale_id, s.customer, m.id AS member_id, s.total, s.datetime
FROM shop_sales s LEFT JOIN members m ON s.customer = m.name
