-- Sales with a non-null, non-zero credit.
SELECT count(*) FILTER (WHERE credit IS NOT NULL AND credit <> 0) AS credit_count FROM shop_sales
