-- The 13 range rules with the distinct rows breaking each.
SELECT 'products' AS table_name, 'unit_cost' AS column_name, COUNT(*) FILTER (WHERE unit_cost < 0) AS violations FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'products', 'list_price', COUNT(*) FILTER (WHERE list_price < 0) FROM (SELECT DISTINCT * FROM products)
UNION ALL SELECT 'shop_orders', 'shipping_fee', COUNT(*) FILTER (WHERE shipping_fee < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders', 'items_subtotal', COUNT(*) FILTER (WHERE items_subtotal < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders', 'discount_total', COUNT(*) FILTER (WHERE discount_total < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'shop_orders', 'order_total', COUNT(*) FILTER (WHERE order_total < 0) FROM (SELECT DISTINCT * FROM shop_orders)
UNION ALL SELECT 'order_items', 'unit_price', COUNT(*) FILTER (WHERE unit_price < 0) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items', 'discount_amount', COUNT(*) FILTER (WHERE discount_amount < 0) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items', 'quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'payments', 'paid_amount', COUNT(*) FILTER (WHERE paid_amount < 0) FROM (SELECT DISTINCT * FROM payments)
UNION ALL SELECT 'order_returns', 'refund_amount', COUNT(*) FILTER (WHERE refund_amount < 0) FROM (SELECT DISTINCT * FROM order_returns)
UNION ALL SELECT 'return_items', 'refund_amount', COUNT(*) FILTER (WHERE refund_amount < 0) FROM (SELECT DISTINCT * FROM return_items)
UNION ALL SELECT 'return_items', 'quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM (SELECT DISTINCT * FROM return_items)
