-- Every schema rule over the eight tables: distinct rows breaking it.
SELECT 'customers' AS table_name, 'not_null:customer_id' AS rule, COUNT(*) FILTER (WHERE "customer_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'customers' AS table_name, 'not_null:full_name' AS rule, COUNT(*) FILTER (WHERE "full_name" IS NULL) AS violations FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'customers' AS table_name, 'not_null:email' AS rule, COUNT(*) FILTER (WHERE "email" IS NULL) AS violations FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'customers' AS table_name, 'not_null:city' AS rule, COUNT(*) FILTER (WHERE "city" IS NULL) AS violations FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'customers' AS table_name, 'not_null:created_at' AS rule, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'customers' AS table_name, 'not_null:updated_at' AS rule, COUNT(*) FILTER (WHERE "updated_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM customers)
UNION ALL
SELECT 'customers', 'primary_key', COUNT(*) FILTER (WHERE customer_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY customer_id) AS n FROM (SELECT DISTINCT * FROM customers))
UNION ALL
SELECT 'customers', 'unique:email', COUNT(*) FROM (SELECT DISTINCT * FROM customers) v JOIN (SELECT customer_id, MAX(updated_at) AS latest FROM customers GROUP BY customer_id) l ON l.customer_id = v.customer_id AND l.latest = v.updated_at WHERE v.email IN (SELECT email FROM (SELECT c.* FROM (SELECT DISTINCT * FROM customers) c JOIN (SELECT customer_id, MAX(updated_at) AS latest FROM customers GROUP BY customer_id) m ON m.customer_id = c.customer_id AND m.latest = c.updated_at) WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
UNION ALL
SELECT 'categories' AS table_name, 'not_null:category_id' AS rule, COUNT(*) FILTER (WHERE "category_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM categories)
UNION ALL
SELECT 'categories' AS table_name, 'not_null:category_name' AS rule, COUNT(*) FILTER (WHERE "category_name" IS NULL) AS violations FROM (SELECT DISTINCT * FROM categories)
UNION ALL
SELECT 'categories' AS table_name, 'not_null:created_at' AS rule, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM categories)
UNION ALL
SELECT 'categories', 'primary_key', COUNT(*) FILTER (WHERE category_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY category_id) AS n FROM (SELECT DISTINCT * FROM categories))
UNION ALL
SELECT 'categories', 'unique:category_name', COUNT(*) FILTER (WHERE category_name IS NOT NULL AND n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY category_name) AS n FROM (SELECT DISTINCT * FROM categories))
UNION ALL
SELECT 'products' AS table_name, 'not_null:product_id' AS rule, COUNT(*) FILTER (WHERE "product_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:category_id' AS rule, COUNT(*) FILTER (WHERE "category_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:sku' AS rule, COUNT(*) FILTER (WHERE "sku" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:product_name' AS rule, COUNT(*) FILTER (WHERE "product_name" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:unit_cost' AS rule, COUNT(*) FILTER (WHERE "unit_cost" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:list_price' AS rule, COUNT(*) FILTER (WHERE "list_price" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:is_active' AS rule, COUNT(*) FILTER (WHERE "is_active" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:created_at' AS rule, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products' AS table_name, 'not_null:updated_at' AS rule, COUNT(*) FILTER (WHERE "updated_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products', 'primary_key', COUNT(*) FILTER (WHERE product_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY product_id) AS n FROM (SELECT DISTINCT * FROM products))
UNION ALL
SELECT 'products', 'unique:sku', COUNT(*) FILTER (WHERE sku IS NOT NULL AND n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY sku) AS n FROM (SELECT DISTINCT * FROM products))
UNION ALL
SELECT 'products', 'foreign_key:category_id', COUNT(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products', 'range:unit_cost', COUNT(*) FILTER (WHERE unit_cost < 0) FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'products', 'range:list_price', COUNT(*) FILTER (WHERE list_price < 0) FROM (SELECT DISTINCT * FROM products)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:order_id' AS rule, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:customer_id' AS rule, COUNT(*) FILTER (WHERE "customer_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:order_date' AS rule, COUNT(*) FILTER (WHERE "order_date" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:status' AS rule, COUNT(*) FILTER (WHERE "status" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:channel' AS rule, COUNT(*) FILTER (WHERE "channel" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:shipping_fee' AS rule, COUNT(*) FILTER (WHERE "shipping_fee" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:items_subtotal' AS rule, COUNT(*) FILTER (WHERE "items_subtotal" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:discount_total' AS rule, COUNT(*) FILTER (WHERE "discount_total" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:order_total' AS rule, COUNT(*) FILTER (WHERE "order_total" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:created_at' AS rule, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders' AS table_name, 'not_null:updated_at' AS rule, COUNT(*) FILTER (WHERE "updated_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders', 'primary_key', COUNT(*) FILTER (WHERE order_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS n FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL
SELECT 'shop_orders', 'foreign_key:customer_id', COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders', 'range:shipping_fee', COUNT(*) FILTER (WHERE shipping_fee < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders', 'range:items_subtotal', COUNT(*) FILTER (WHERE items_subtotal < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders', 'range:discount_total', COUNT(*) FILTER (WHERE discount_total < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders', 'range:order_total', COUNT(*) FILTER (WHERE order_total < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders', 'enum:status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('completed', 'cancelled')) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'shop_orders', 'enum:channel', COUNT(*) FILTER (WHERE channel IS NOT NULL AND channel NOT IN ('web', 'app')) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:order_item_id' AS rule, COUNT(*) FILTER (WHERE "order_item_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:order_id' AS rule, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:product_id' AS rule, COUNT(*) FILTER (WHERE "product_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:quantity' AS rule, COUNT(*) FILTER (WHERE "quantity" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:unit_price' AS rule, COUNT(*) FILTER (WHERE "unit_price" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:discount_amount' AS rule, COUNT(*) FILTER (WHERE "discount_amount" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:created_at' AS rule, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items', 'primary_key', COUNT(*) FILTER (WHERE order_item_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_item_id) AS n FROM (SELECT DISTINCT * FROM order_items))
UNION ALL
SELECT 'order_items', 'foreign_key:order_id', COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items', 'foreign_key:product_id', COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items', 'range:unit_price', COUNT(*) FILTER (WHERE unit_price < 0) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items', 'range:discount_amount', COUNT(*) FILTER (WHERE discount_amount < 0) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items', 'range:quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'order_items', 'line_discount', COUNT(*) FILTER (WHERE discount_amount > quantity * unit_price) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:payment_id' AS rule, COUNT(*) FILTER (WHERE "payment_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:order_id' AS rule, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:method' AS rule, COUNT(*) FILTER (WHERE "method" IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:status' AS rule, COUNT(*) FILTER (WHERE "status" IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:paid_amount' AS rule, COUNT(*) FILTER (WHERE "paid_amount" IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:paid_at' AS rule, COUNT(*) FILTER (WHERE "paid_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:created_at' AS rule, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments', 'primary_key', COUNT(*) FILTER (WHERE payment_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY payment_id) AS n FROM (SELECT DISTINCT * FROM payments))
UNION ALL
SELECT 'payments', 'foreign_key:order_id', COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments', 'range:paid_amount', COUNT(*) FILTER (WHERE paid_amount < 0) FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments', 'enum:method', COUNT(*) FILTER (WHERE method IS NOT NULL AND method NOT IN ('cod', 'card', 'wallet')) FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'payments', 'enum:status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('authorized', 'captured', 'failed', 'refunded')) FROM (SELECT DISTINCT * FROM payments)
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null:return_id' AS rule, COUNT(*) FILTER (WHERE "return_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null:order_id' AS rule, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null:status' AS rule, COUNT(*) FILTER (WHERE "status" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null:return_date' AS rule, COUNT(*) FILTER (WHERE "return_date" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null:reason' AS rule, COUNT(*) FILTER (WHERE "reason" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null:refund_amount' AS rule, COUNT(*) FILTER (WHERE "refund_amount" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns' AS table_name, 'not_null:created_at' AS rule, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS violations FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns', 'primary_key', COUNT(*) FILTER (WHERE return_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY return_id) AS n FROM (SELECT DISTINCT * FROM order_returns))
UNION ALL
SELECT 'order_returns', 'unique:order_id', COUNT(*) FILTER (WHERE order_id IS NOT NULL AND n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS n FROM (SELECT DISTINCT * FROM order_returns))
UNION ALL
SELECT 'order_returns', 'foreign_key:order_id', COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns', 'range:refund_amount', COUNT(*) FILTER (WHERE refund_amount < 0) FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns', 'enum:status', COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('requested', 'approved', 'rejected', 'received', 'refunded')) FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'order_returns', 'returns_completed', COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE status = 'completed')) FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL
SELECT 'return_items' AS table_name, 'not_null:return_item_id' AS rule, COUNT(*) FILTER (WHERE "return_item_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items' AS table_name, 'not_null:return_id' AS rule, COUNT(*) FILTER (WHERE "return_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items' AS table_name, 'not_null:order_item_id' AS rule, COUNT(*) FILTER (WHERE "order_item_id" IS NULL) AS violations FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items' AS table_name, 'not_null:quantity' AS rule, COUNT(*) FILTER (WHERE "quantity" IS NULL) AS violations FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items' AS table_name, 'not_null:refund_amount' AS rule, COUNT(*) FILTER (WHERE "refund_amount" IS NULL) AS violations FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items', 'primary_key', COUNT(*) FILTER (WHERE return_item_id IS NULL OR n > 1) FROM (SELECT *, COUNT(*) OVER (PARTITION BY return_item_id) AS n FROM (SELECT DISTINCT * FROM return_items))
UNION ALL
SELECT 'return_items', 'foreign_key:return_id', COUNT(*) FILTER (WHERE return_id IS NOT NULL AND return_id NOT IN (SELECT return_id FROM order_returns WHERE return_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items', 'foreign_key:order_item_id', COUNT(*) FILTER (WHERE order_item_id IS NOT NULL AND order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)) FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items', 'range:refund_amount', COUNT(*) FILTER (WHERE refund_amount < 0) FROM (SELECT DISTINCT * FROM return_items)
UNION ALL
SELECT 'return_items', 'range:quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM (SELECT DISTINCT * FROM return_items)
