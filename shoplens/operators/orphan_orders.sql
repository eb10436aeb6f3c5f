-- Distinct orders whose customer does not exist.
SELECT COUNT(*) AS orphan_orders
FROM (SELECT DISTINCT * FROM shop_orders) o
WHERE o.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
