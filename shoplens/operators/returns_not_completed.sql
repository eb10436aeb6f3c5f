-- Returns whose order is missing or not completed.
WITH s AS (SELECT DISTINCT order_id, status FROM shop_orders)
SELECT r.return_id, r.order_id, s.status AS order_status,
       CASE WHEN s.order_id IS NULL THEN 'missing order' ELSE 'not completed' END AS problem
FROM (SELECT DISTINCT * FROM order_returns) r
LEFT JOIN s ON s.order_id = r.order_id
WHERE s.order_id IS NULL OR s.status IS DISTINCT FROM 'completed'
