-- Sales and income by weekday (1 = Sunday) and hour of the shop's wall time.
SELECT CAST(dayofweek(datetime) + 1 AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS sales, coalesce(sum(total), 0) AS income
FROM shop_sales WHERE datetime IS NOT NULL
GROUP BY 1, 2
