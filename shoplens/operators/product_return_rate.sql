-- Per product sold on a completed order: orders holding it and how many
-- of those returned a line of it.
WITH i AS (SELECT DISTINCT * FROM order_items),
sold AS (
  SELECT DISTINCT order_id, product_id FROM i
  WHERE order_id IN (SELECT order_id FROM shop_orders WHERE status = 'completed')
),
ret AS (
  SELECT DISTINCT r.order_id, i.product_id
  FROM return_items ri
  JOIN order_returns r ON r.return_id = ri.return_id
  JOIN i ON i.order_item_id = ri.order_item_id
),
agg AS (
  SELECT s.product_id, COUNT(*) AS completed_orders, COUNT(ret.order_id) AS returned_orders
  FROM sold s LEFT JOIN ret ON ret.order_id = s.order_id AND ret.product_id = s.product_id
  GROUP BY s.product_id
)
SELECT a.product_id, p.sku, c.category_name, a.completed_orders, a.returned_orders,
       CAST((20000 * CAST(a.returned_orders AS HUGEINT) + a.completed_orders) // (2 * a.completed_orders)
            AS DECIMAL(38, 0)) * 0.01 AS return_rate_pct
FROM agg a
LEFT JOIN products p ON p.product_id = a.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
