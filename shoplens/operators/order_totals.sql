-- Per order: totals recomputed from its lines and shipping fee.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT order_id, SUM(quantity * unit_price) AS sub, SUM(COALESCE(discount_amount, 0)) AS disc
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, o.shipping_fee,
       CAST(COALESCE(l.sub, 0) AS DECIMAL(38, 2)) AS items_subtotal,
       CAST(COALESCE(l.disc, 0) AS DECIMAL(38, 2)) AS discount_total,
       CAST(greatest(0, COALESCE(l.sub, 0) - COALESCE(l.disc, 0) + o.shipping_fee) AS DECIMAL(38, 2))
         AS order_total
FROM o LEFT JOIN l ON l.order_id = o.order_id
