-- Per customer seen in orders: counts by status, first and last order,
-- cash net revenue of completed orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT order_id, SUM(paid_amount) AS paid
      FROM (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'authorized'))
      GROUP BY order_id),
r AS (SELECT order_id, SUM(refund_amount) AS refund
      FROM (SELECT DISTINCT * FROM order_returns) GROUP BY order_id),
c AS (SELECT o.*, COALESCE(p.paid, 0) - COALESCE(r.refund, 0) AS net
      FROM o LEFT JOIN p ON p.order_id = o.order_id LEFT JOIN r ON r.order_id = o.order_id)
SELECT customer_id,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status = 'completed') AS completed_orders,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date,
       CAST(COALESCE(SUM(net) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38, 2)) AS net_revenue
FROM c
GROUP BY customer_id
