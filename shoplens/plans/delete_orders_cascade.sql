-- Rows per table before and after deleting cancelled orders placed before July 2024.
WITH gone AS (SELECT DISTINCT order_id FROM shop_orders WHERE status = 'cancelled' AND order_date < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS rows_before, (SELECT COUNT(*) FROM customers) AS rows_after
UNION ALL
SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM categories) AS rows_before, (SELECT COUNT(*) FROM categories) AS rows_after
UNION ALL
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM products) AS rows_before, (SELECT COUNT(*) FROM products) AS rows_after
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS rows_before, (SELECT COUNT(*) FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM gone)) AS rows_after
UNION ALL
SELECT 'order_items' AS table_name, (SELECT COUNT(*) FROM order_items) AS rows_before, (SELECT COUNT(*) FROM order_items WHERE order_id NOT IN (SELECT order_id FROM gone)) AS rows_after
UNION ALL
SELECT 'payments' AS table_name, (SELECT COUNT(*) FROM payments) AS rows_before, (SELECT COUNT(*) FROM payments WHERE order_id NOT IN (SELECT order_id FROM gone)) AS rows_after
UNION ALL
SELECT 'order_returns' AS table_name, (SELECT COUNT(*) FROM order_returns) AS rows_before, (SELECT COUNT(*) FROM order_returns WHERE order_id NOT IN (SELECT order_id FROM gone)) AS rows_after
UNION ALL
SELECT 'return_items' AS table_name, (SELECT COUNT(*) FROM return_items) AS rows_before, (SELECT COUNT(*) FROM return_items
     WHERE return_id NOT IN (SELECT return_id FROM order_returns WHERE order_id IN (SELECT order_id FROM gone))
       AND order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_id IN (SELECT order_id FROM gone))) AS rows_after
