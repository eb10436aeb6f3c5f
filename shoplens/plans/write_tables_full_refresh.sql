-- After two refreshes each table holds its rows once.
SELECT 'customers' AS table_name, COUNT(*) AS rows_stored FROM customers
UNION ALL
SELECT 'categories' AS table_name, COUNT(*) AS rows_stored FROM categories
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows_stored FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows_stored FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS rows_stored FROM order_items
UNION ALL
SELECT 'payments' AS table_name, COUNT(*) AS rows_stored FROM payments
UNION ALL
SELECT 'order_returns' AS table_name, COUNT(*) AS rows_stored FROM order_returns
UNION ALL
SELECT 'return_items' AS table_name, COUNT(*) AS rows_stored FROM return_items
