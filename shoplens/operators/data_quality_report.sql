-- The four data-quality counts in one row.
SELECT
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders) o
   WHERE o.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
    AS orphan_orders,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items) i
   LEFT JOIN (SELECT DISTINCT order_id FROM shop_orders) o ON o.order_id = i.order_id
   LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = i.product_id
   WHERE o.order_id IS NULL OR p.product_id IS NULL) AS orphan_items,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_returns) r
   WHERE r.order_id IN (SELECT order_id FROM shop_orders WHERE status <> 'completed'))
    AS bad_returns,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_returns) r
   JOIN (SELECT DISTINCT * FROM payments) p ON p.order_id = r.order_id
   WHERE r.refund_amount > p.paid_amount + 0.01) AS refund_overpaid
