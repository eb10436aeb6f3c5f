-- Every completed order with its rank by order total and its quintile.
WITH o AS (SELECT DISTINCT order_id, order_total FROM shop_orders WHERE status = 'completed')
SELECT order_id, order_total,
       CAST(ROW_NUMBER() OVER (ORDER BY order_total DESC, order_id) AS BIGINT) AS order_rank,
       CAST(NTILE(5) OVER (ORDER BY order_total DESC, order_id) AS INTEGER) AS quintile
FROM o
