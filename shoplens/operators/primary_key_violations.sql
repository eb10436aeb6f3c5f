-- Per table, key values that are null or held by several rows.
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (customer_id, full_name, email, city, created_at, updated_at)) AS distinct_rows FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'categories' AS table_name, CAST(category_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (category_id, category_name, created_at)) AS distinct_rows FROM categories GROUP BY category_id HAVING category_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (product_id, category_id, sku, product_name, unit_cost, list_price, is_active, created_at, updated_at)) AS distinct_rows FROM products GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shop_orders' AS table_name, CAST(order_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (order_id, customer_id, order_date, status, channel, shipping_fee, items_subtotal, discount_total, order_total, created_at, updated_at)) AS distinct_rows FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (order_item_id, order_id, product_id, quantity, unit_price, discount_amount, created_at)) AS distinct_rows FROM order_items GROUP BY order_item_id HAVING order_item_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'payments' AS table_name, CAST(payment_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (payment_id, order_id, method, status, paid_amount, paid_at, provider_txn_id, created_at)) AS distinct_rows FROM payments GROUP BY payment_id HAVING payment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'order_returns' AS table_name, CAST(return_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (return_id, order_id, status, return_date, reason, refund_amount, created_at)) AS distinct_rows FROM order_returns GROUP BY return_id HAVING return_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'return_items' AS table_name, CAST(return_item_id AS BIGINT) AS key_value, COUNT(*) AS row_count, COUNT(DISTINCT (return_item_id, return_id, order_item_id, quantity, refund_amount)) AS distinct_rows FROM return_items GROUP BY return_item_id HAVING return_item_id IS NULL OR COUNT(*) > 1
