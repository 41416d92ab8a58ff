-- The stored sales with their sale month.
SELECT *, strftime(datetime, '%Y-%m') AS month FROM shop_sales
