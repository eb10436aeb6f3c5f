-- One row per order: good payments summed, refunds summed.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT order_id, SUM(paid_amount) AS paid
      FROM (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'authorized'))
      GROUP BY order_id),
r AS (SELECT order_id, SUM(refund_amount) AS refund
      FROM (SELECT DISTINCT * FROM order_returns) GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.channel, o.status,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(38, 2)) AS paid_amount,
       CAST(COALESCE(r.refund, 0) AS DECIMAL(38, 2)) AS refund_amount,
       CAST(COALESCE(p.paid, 0) - COALESCE(r.refund, 0) AS DECIMAL(38, 2)) AS net_revenue
FROM o
LEFT JOIN p ON p.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id
