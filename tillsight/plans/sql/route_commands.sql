-- Known actions with an object body and their number of top-level keys.
SELECT seq, ts, action, CAST(len(json_keys(body)) AS INTEGER) AS payload_keys
FROM (SELECT DISTINCT ON (seq) * FROM commands) c
WHERE action IN ('addSales', 'updateSales', 'editSalesLoad', 'addMember', 'addExpenses', 'payExpense', 'addStock', 'addFoodStock', 'addBeverageStock', 'addProductStocks', 'addProduct', 'addFood', 'addBeverage', 'addInventory', 'editProduct', 'editFood', 'editBeverage') AND json_valid(body) AND json_type(body) = 'OBJECT'
