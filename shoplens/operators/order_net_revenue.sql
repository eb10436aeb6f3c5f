-- The order net revenue view: one row per order x good payment x return.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'authorized')),
r AS (SELECT DISTINCT * FROM order_returns)
SELECT o.order_id, o.customer_id, o.order_date, o.channel, o.status,
       CAST(COALESCE(p.paid_amount, 0) AS DECIMAL(14, 2)) AS paid_amount,
       CAST(COALESCE(r.refund_amount, 0) AS DECIMAL(14, 2)) AS refund_amount,
       CAST(COALESCE(p.paid_amount, 0) - COALESCE(r.refund_amount, 0) AS DECIMAL(15, 2)) AS net_revenue
FROM o
LEFT JOIN p ON p.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id
