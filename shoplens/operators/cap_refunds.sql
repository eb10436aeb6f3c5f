-- Each return's refund capped at its lines' net value, then held in [0, paid].
WITH lv AS (
  SELECT order_item_id,
         greatest(0, quantity * unit_price - COALESCE(discount_amount, 0)) AS v
  FROM (SELECT DISTINCT * FROM order_items)
),
ln AS (
  SELECT n.return_id, SUM(lv.v) AS lines_net
  FROM (SELECT DISTINCT return_id, order_item_id FROM return_items) n
  JOIN lv ON lv.order_item_id = n.order_item_id
  GROUP BY n.return_id
),
lp AS (
  SELECT order_id, paid_amount FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY payment_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM payments)) WHERE rn = 1
),
x AS (
  SELECT r.return_id, r.order_id, r.refund_amount,
         CAST(COALESCE(ln.lines_net, 0) AS DECIMAL(38, 2)) AS lines_net,
         CAST(COALESCE(lp.paid_amount, 0) AS DECIMAL(14, 2)) AS paid_amount
  FROM (SELECT DISTINCT * FROM order_returns) r
  LEFT JOIN ln ON ln.return_id = r.return_id
  LEFT JOIN lp ON lp.order_id = r.order_id
)
SELECT return_id, order_id, refund_amount, lines_net, paid_amount,
       CAST(greatest(0, least(paid_amount,
            CASE WHEN lines_net > 0 THEN least(refund_amount, lines_net) ELSE refund_amount END))
            AS DECIMAL(38, 2)) AS capped_refund
FROM x
