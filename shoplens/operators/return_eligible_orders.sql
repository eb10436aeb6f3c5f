-- Completed orders whose last payment (largest id, any status) paid more than 0.
WITH p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY payment_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM payments)
)
SELECT p.order_id, p.payment_id, p.paid_amount
FROM p
WHERE p.rn = 1 AND p.paid_amount > 0
  AND p.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
