-- Every table exported: rows written and the header line.
SELECT 'customers' AS table_name, COUNT(*) AS rows_written, 'customer_id,full_name,email,city,created_at,updated_at' AS header FROM customers
UNION ALL
SELECT 'categories' AS table_name, COUNT(*) AS rows_written, 'category_id,category_name,created_at' AS header FROM categories
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows_written, 'product_id,category_id,sku,product_name,unit_cost,list_price,is_active,created_at,updated_at' AS header FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows_written, 'order_id,customer_id,order_date,status,channel,shipping_fee,items_subtotal,discount_total,order_total,created_at,updated_at' AS header FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS rows_written, 'order_item_id,order_id,product_id,quantity,unit_price,discount_amount,created_at' AS header FROM order_items
UNION ALL
SELECT 'payments' AS table_name, COUNT(*) AS rows_written, 'payment_id,order_id,method,status,paid_amount,paid_at,provider_txn_id,created_at' AS header FROM payments
UNION ALL
SELECT 'order_returns' AS table_name, COUNT(*) AS rows_written, 'return_id,order_id,status,return_date,reason,refund_amount,created_at' AS header FROM order_returns
UNION ALL
SELECT 'return_items' AS table_name, COUNT(*) AS rows_written, 'return_item_id,return_id,order_item_id,quantity,refund_amount' AS header FROM return_items
