-- Per channel over the order net revenue view.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'authorized')),
r AS (SELECT DISTINCT * FROM order_returns),
v AS (
  SELECT o.channel, o.status,
         COALESCE(p.paid_amount, 0) - COALESCE(r.refund_amount, 0) AS net_revenue
  FROM o
  LEFT JOIN p ON p.order_id = o.order_id
  LEFT JOIN r ON r.order_id = o.order_id
),
m AS (
  SELECT channel,
         COUNT(*) FILTER (WHERE status = 'completed') AS completed_orders,
         COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
         COUNT(*) AS all_rows,
         SUM(net_revenue) FILTER (WHERE status = 'completed') AS net_revenue
  FROM v
  GROUP BY 1
)
SELECT channel, completed_orders,
       CASE WHEN completed_orders = 0 THEN NULL
            ELSE CAST(sign(CAST(net_revenue * 100 AS HUGEINT))
                      * ((2 * abs(CAST(net_revenue * 100 AS HUGEINT)) + completed_orders)
                         // (2 * completed_orders)) AS DECIMAL(38, 0)) * 0.01
       END AS avg_order_value_net,
       CAST((20000 * CAST(cancelled_orders AS HUGEINT) + all_rows) // (2 * all_rows)
            AS DECIMAL(38, 0)) * 0.01 AS cancel_rate_pct
FROM m
ORDER BY completed_orders DESC, channel
