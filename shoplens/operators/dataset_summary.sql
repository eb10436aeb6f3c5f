-- Row count of each table, plus distinct completed and cancelled orders.
SELECT 'customers' AS item, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'categories', COUNT(*) FROM categories
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'order_returns', COUNT(*) FROM order_returns
UNION ALL SELECT 'return_items', COUNT(*) FROM return_items
UNION ALL SELECT 'completed_orders', COUNT(DISTINCT order_id) FROM shop_orders WHERE status = 'completed'
UNION ALL SELECT 'cancelled_orders', COUNT(DISTINCT order_id) FROM shop_orders WHERE status = 'cancelled'
