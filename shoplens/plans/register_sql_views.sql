-- Rows a SQL count returns over each registered name.
SELECT 'customers' AS view_name, COUNT(*) AS row_count FROM customers
UNION ALL
SELECT 'categories' AS view_name, COUNT(*) AS row_count FROM categories
UNION ALL
SELECT 'products' AS view_name, COUNT(*) AS row_count FROM products
UNION ALL
SELECT 'shop_orders' AS view_name, COUNT(*) AS row_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS view_name, COUNT(*) AS row_count FROM order_items
UNION ALL
SELECT 'payments' AS view_name, COUNT(*) AS row_count FROM payments
UNION ALL
SELECT 'order_returns' AS view_name, COUNT(*) AS row_count FROM order_returns
UNION ALL
SELECT 'return_items' AS view_name, COUNT(*) AS row_count FROM return_items
UNION ALL
SELECT 'v_order_net_revenue', COUNT(*)
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'authorized')) p ON p.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM order_returns) r ON r.order_id = o.order_id
