-- Distinct lines missing their order or their product (counted once).
SELECT COUNT(*) AS orphan_items
FROM (SELECT DISTINCT * FROM order_items) i
LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON o.order_id = i.order_id
LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = i.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL
