-- Supply items below 50, unknown stock read as 0.
SELECT count(*) FILTER (WHERE coalesce(stocks, 0) < 50) AS low_count FROM inventory
