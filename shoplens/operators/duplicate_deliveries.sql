-- Per table: rows, distinct rows and exact copies.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM (
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows
UNION ALL SELECT 'categories', (SELECT COUNT(*) FROM categories), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM categories))
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'payments', (SELECT COUNT(*) FROM payments), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'order_returns', (SELECT COUNT(*) FROM order_returns), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_returns))
UNION ALL SELECT 'return_items', (SELECT COUNT(*) FROM return_items), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM return_items))
)
