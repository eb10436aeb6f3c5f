-- Per month of completed orders: line revenue against cash net revenue.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status = 'completed'),
l AS (SELECT order_id, SUM(quantity * unit_price - COALESCE(discount_amount, 0)) AS line_revenue
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, SUM(paid_amount) AS paid, COUNT(*) AS n
      FROM (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'authorized'))
      GROUP BY order_id),
r AS (SELECT order_id, SUM(refund_amount) AS refund
      FROM (SELECT DISTINCT * FROM order_returns) GROUP BY order_id)
SELECT CAST(date_trunc('month', timezone('UTC', o.order_date)) AS DATE) AS month,
       CAST(SUM(COALESCE(l.line_revenue, 0)) AS DECIMAL(38, 2)) AS line_revenue,
       CAST(SUM(o.shipping_fee) AS DECIMAL(38, 2)) AS shipping,
       CAST(SUM(COALESCE(p.paid, 0)) AS DECIMAL(38, 2)) AS paid,
       CAST(SUM(COALESCE(r.refund, 0)) AS DECIMAL(38, 2)) AS refunds,
       CAST(SUM(COALESCE(p.paid, 0)) - SUM(COALESCE(r.refund, 0)) AS DECIMAL(38, 2)) AS cash_net,
       COUNT(*) FILTER (WHERE p.n IS NULL) AS unpaid_orders
FROM o
LEFT JOIN l ON l.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id
GROUP BY 1
