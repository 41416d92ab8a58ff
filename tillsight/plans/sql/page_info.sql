-- Record and page counts for the three paged tables (ten rows a page).
SELECT table_name, records, CAST(ceil(records / 10.0) AS BIGINT) AS pages, CAST(1 AS INTEGER) AS page
FROM (
    SELECT 'sales' AS table_name, count(*) AS records FROM shop_sales
    UNION ALL SELECT 'expenses', count(*) FROM expenses
    UNION ALL SELECT 'members', count(*) FROM members
) c
