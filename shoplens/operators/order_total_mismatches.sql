-- Orders whose stored totals differ from totals recomputed from their lines.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
l AS (SELECT order_id, SUM(quantity * unit_price) AS sub, SUM(COALESCE(discount_amount, 0)) AS disc
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
c AS (
  SELECT o.order_id, o.items_subtotal,
         CAST(COALESCE(l.sub, 0) AS DECIMAL(38, 2)) AS items_subtotal_calc,
         o.discount_total,
         CAST(COALESCE(l.disc, 0) AS DECIMAL(38, 2)) AS discount_total_calc,
         o.order_total,
         CAST(greatest(0, COALESCE(l.sub, 0) - COALESCE(l.disc, 0) + o.shipping_fee) AS DECIMAL(38, 2))
           AS order_total_calc
  FROM o LEFT JOIN l ON l.order_id = o.order_id
)
SELECT * FROM c
WHERE items_subtotal <> items_subtotal_calc OR discount_total <> discount_total_calc
   OR order_total <> order_total_calc
