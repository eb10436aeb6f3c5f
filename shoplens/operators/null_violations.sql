-- Per (table, required column): distinct rows holding a null there.
SELECT * FROM (
SELECT 'customers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE "customer_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'customers' AS table_name, 'full_name' AS column_name, COUNT(*) FILTER (WHERE "full_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, COUNT(*) FILTER (WHERE "email" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, COUNT(*) FILTER (WHERE "city" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'customers' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'customers' AS table_name, 'updated_at' AS column_name, COUNT(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM customers)
UNION ALL SELECT 'categories' AS table_name, 'category_id' AS column_name, COUNT(*) FILTER (WHERE "category_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM categories)
UNION ALL SELECT 'categories' AS table_name, 'category_name' AS column_name, COUNT(*) FILTER (WHERE "category_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM categories)
UNION ALL SELECT 'categories' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM categories)
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, COUNT(*) FILTER (WHERE "product_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'category_id' AS column_name, COUNT(*) FILTER (WHERE "category_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'sku' AS column_name, COUNT(*) FILTER (WHERE "sku" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, COUNT(*) FILTER (WHERE "product_name" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'unit_cost' AS column_name, COUNT(*) FILTER (WHERE "unit_cost" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'list_price' AS column_name, COUNT(*) FILTER (WHERE "list_price" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'is_active' AS column_name, COUNT(*) FILTER (WHERE "is_active" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products' AS table_name, 'updated_at' AS column_name, COUNT(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE "customer_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, COUNT(*) FILTER (WHERE "order_date" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'status' AS column_name, COUNT(*) FILTER (WHERE "status" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'channel' AS column_name, COUNT(*) FILTER (WHERE "channel" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'shipping_fee' AS column_name, COUNT(*) FILTER (WHERE "shipping_fee" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'items_subtotal' AS column_name, COUNT(*) FILTER (WHERE "items_subtotal" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'discount_total' AS column_name, COUNT(*) FILTER (WHERE "discount_total" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'order_total' AS column_name, COUNT(*) FILTER (WHERE "order_total" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders' AS table_name, 'updated_at' AS column_name, COUNT(*) FILTER (WHERE "updated_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, COUNT(*) FILTER (WHERE "order_item_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, COUNT(*) FILTER (WHERE "product_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS column_name, COUNT(*) FILTER (WHERE "quantity" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items' AS table_name, 'unit_price' AS column_name, COUNT(*) FILTER (WHERE "unit_price" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items' AS table_name, 'discount_amount' AS column_name, COUNT(*) FILTER (WHERE "discount_amount" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, COUNT(*) FILTER (WHERE "payment_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'payments' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'payments' AS table_name, 'method' AS column_name, COUNT(*) FILTER (WHERE "method" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'payments' AS table_name, 'status' AS column_name, COUNT(*) FILTER (WHERE "status" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'payments' AS table_name, 'paid_amount' AS column_name, COUNT(*) FILTER (WHERE "paid_amount" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'payments' AS table_name, 'paid_at' AS column_name, COUNT(*) FILTER (WHERE "paid_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'payments' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'order_returns' AS table_name, 'return_id' AS column_name, COUNT(*) FILTER (WHERE "return_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'order_returns' AS table_name, 'order_id' AS column_name, COUNT(*) FILTER (WHERE "order_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'order_returns' AS table_name, 'status' AS column_name, COUNT(*) FILTER (WHERE "status" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'order_returns' AS table_name, 'return_date' AS column_name, COUNT(*) FILTER (WHERE "return_date" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'order_returns' AS table_name, 'reason' AS column_name, COUNT(*) FILTER (WHERE "reason" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'order_returns' AS table_name, 'refund_amount' AS column_name, COUNT(*) FILTER (WHERE "refund_amount" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'order_returns' AS table_name, 'created_at' AS column_name, COUNT(*) FILTER (WHERE "created_at" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'return_items' AS table_name, 'return_item_id' AS column_name, COUNT(*) FILTER (WHERE "return_item_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM return_items)
UNION ALL SELECT 'return_items' AS table_name, 'return_id' AS column_name, COUNT(*) FILTER (WHERE "return_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM return_items)
UNION ALL SELECT 'return_items' AS table_name, 'order_item_id' AS column_name, COUNT(*) FILTER (WHERE "order_item_id" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM return_items)
UNION ALL SELECT 'return_items' AS table_name, 'quantity' AS column_name, COUNT(*) FILTER (WHERE "quantity" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM return_items)
UNION ALL SELECT 'return_items' AS table_name, 'refund_amount' AS column_name, COUNT(*) FILTER (WHERE "refund_amount" IS NULL) AS null_rows FROM (SELECT DISTINCT * FROM return_items)
) WHERE null_rows > 0
