-- Non-null values outside the five enumerations.
SELECT 'shop_orders' AS table_name, 'status' AS column_name, status AS bad_value, COUNT(*) AS row_count
FROM (SELECT DISTINCT * FROM shop_orders) WHERE status NOT IN ('completed', 'cancelled') GROUP BY 3
UNION ALL
SELECT 'shop_orders', 'channel', channel, COUNT(*)
FROM (SELECT DISTINCT * FROM shop_orders) WHERE channel NOT IN ('web', 'app') GROUP BY 3
UNION ALL
SELECT 'payments', 'method', method, COUNT(*)
FROM (SELECT DISTINCT * FROM payments) WHERE method NOT IN ('cod', 'card', 'wallet') GROUP BY 3
UNION ALL
SELECT 'payments', 'status', status, COUNT(*)
FROM (SELECT DISTINCT * FROM payments)
WHERE status NOT IN ('authorized', 'captured', 'failed', 'refunded') GROUP BY 3
UNION ALL
SELECT 'order_returns', 'status', status, COUNT(*)
FROM (SELECT DISTINCT * FROM order_returns)
WHERE status NOT IN ('requested', 'approved', 'rejected', 'received', 'refunded') GROUP BY 3
