-- Child rows whose reference resolves to no parent, per missing id.
SELECT 'products' AS table_name, 'category_id' AS column_name, category_id AS missing_id, COUNT(*) AS row_count
FROM (SELECT DISTINCT * FROM products) c
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'shop_orders', 'customer_id', customer_id, COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_items', 'order_id', order_id, COUNT(*) FROM (SELECT DISTINCT * FROM order_items)
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_items', 'product_id', product_id, COUNT(*) FROM (SELECT DISTINCT * FROM order_items)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'payments', 'order_id', order_id, COUNT(*) FROM (SELECT DISTINCT * FROM payments)
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'order_returns', 'order_id', order_id, COUNT(*) FROM (SELECT DISTINCT * FROM order_returns)
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'return_items', 'return_id', return_id, COUNT(*) FROM (SELECT DISTINCT * FROM return_items)
WHERE return_id IS NOT NULL AND return_id NOT IN (SELECT return_id FROM order_returns WHERE return_id IS NOT NULL)
GROUP BY 3
UNION ALL
SELECT 'return_items', 'order_item_id', order_item_id, COUNT(*) FROM (SELECT DISTINCT * FROM return_items)
WHERE order_item_id IS NOT NULL
  AND order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)
GROUP BY 3
