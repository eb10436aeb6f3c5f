-- Returns whose order exists with a non-null status other than 'completed'.
SELECT COUNT(*) AS bad_returns
FROM (SELECT DISTINCT * FROM order_returns) r
WHERE r.order_id IN (SELECT order_id FROM shop_orders WHERE status <> 'completed')
