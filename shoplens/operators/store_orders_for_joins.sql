-- Per order id found in any of four tables, how many rows each holds for it.
SELECT order_id, SUM(o)::BIGINT AS order_rows, SUM(l)::BIGINT AS line_rows, SUM(p)::BIGINT AS payment_rows,
       SUM(r)::BIGINT AS return_rows
FROM (SELECT order_id, 1 AS o, 0 AS l, 0 AS p, 0 AS r FROM shop_orders
      UNION ALL SELECT order_id, 0, 1, 0, 0 FROM order_items
      UNION ALL SELECT order_id, 0, 0, 1, 0 FROM payments
      UNION ALL SELECT order_id, 0, 0, 0, 1 FROM order_returns)
GROUP BY order_id
