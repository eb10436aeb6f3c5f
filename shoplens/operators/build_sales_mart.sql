-- Sales lines with their order's payments and refunds shared out to the cent.
WITH o AS (SELECT DISTINCT order_id, order_date, status, channel, customer_id FROM shop_orders),
l AS (
  SELECT o.order_id, i.order_item_id, i.product_id, COALESCE(i.quantity, 0) AS quantity,
         COALESCE(i.quantity * i.unit_price - COALESCE(i.discount_amount, 0), 0)::DECIMAL(38,2) AS revenue
  FROM o LEFT JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)),
c AS (  -- every amount to share out, beside the lines that take part
  SELECT 'paid' AS kind, order_id AS source, l.order_id, l.order_item_id, revenue, p.amount
  FROM l JOIN (SELECT order_id, SUM(paid_amount) AS amount FROM (SELECT DISTINCT * FROM payments)
               WHERE status IN ('captured', 'authorized') GROUP BY order_id) p USING (order_id)
  UNION ALL
  SELECT 'refunded', r.return_id, l.order_id, l.order_item_id, revenue, r.refund_amount
  FROM l JOIN (SELECT DISTINCT * FROM order_returns) r USING (order_id)
  WHERE EXISTS (FROM return_items n WHERE n.return_id = r.return_id AND n.order_item_id = l.order_item_id)
     OR NOT EXISTS (FROM return_items n JOIN l m ON m.order_item_id = n.order_item_id
                    WHERE n.return_id = r.return_id AND m.order_id = r.order_id)),
x AS (
  SELECT *, (100 * amount)::HUGEINT AS cents, (100 * greatest(0, revenue))::HUGEINT AS weight,
         ROW_NUMBER() OVER g AS pos, COUNT(*) OVER w AS n, SUM((100 * greatest(0, revenue))::HUGEINT) OVER w AS total
  FROM c WINDOW w AS (PARTITION BY kind, source), g AS (PARTITION BY kind, source ORDER BY order_item_id)),
s AS (
  SELECT *, CASE WHEN pos = n THEN 0 WHEN total > 0 THEN (2 * cents * weight + total) // (2 * total)
                 ELSE (2 * cents + n) // (2 * n) END AS share
  FROM x),
a AS (
  SELECT kind, order_id, order_item_id,
         CASE WHEN pos < n THEN share ELSE cents - SUM(share) OVER (PARTITION BY kind, source) END AS cents
  FROM s),
m AS (
  SELECT order_id, order_item_id, SUM(cents) FILTER (kind = 'paid') AS paid,
         SUM(cents) FILTER (kind = 'refunded') AS refunded
  FROM a GROUP BY ALL),
v AS (
  SELECT customer_id, city, updated_at, ROW_NUMBER() OVER w AS version, LEAD(updated_at) OVER w AS until
  FROM (SELECT DISTINCT * FROM customers) WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
SELECT l.order_id, l.order_item_id, o.order_date, o.status, o.channel, o.customer_id, v.city AS customer_city,
       l.product_id, k.category_name, l.revenue AS line_revenue,
       (l.quantity * COALESCE(p.unit_cost, 0))::DECIMAL(38,2) AS line_cost,
       (COALESCE(m.paid, 0)::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS paid,
       (COALESCE(m.refunded, 0)::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS refunded
FROM l JOIN o USING (order_id)
LEFT JOIN m ON m.order_id = l.order_id AND m.order_item_id IS NOT DISTINCT FROM l.order_item_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN categories k ON k.category_id = p.category_id
LEFT JOIN v ON v.customer_id = o.customer_id AND (v.version = 1 OR o.order_date >= v.updated_at)
           AND (v.until IS NULL OR o.order_date < v.until)
