-- Monthly change in gross profit per category by volume, price, discount and assortment; in cents.
WITH s AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, c.category_name, l.product_id,
         SUM(l.quantity)::HUGEINT AS units,
         (100 * SUM(l.quantity * l.unit_price))::HUGEINT AS gross,
         (100 * SUM(l.quantity * l.unit_price - COALESCE(l.discount_amount, 0)
                    - l.quantity * COALESCE(p.unit_cost, 0)))::HUGEINT AS profit
  FROM (SELECT DISTINCT * FROM order_items) l
  JOIN (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE status = 'completed') o USING (order_id)
  JOIN products p USING (product_id) JOIN categories c USING (category_id)
  GROUP BY ALL),
j AS (
  SELECT COALESCE(n.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month,
         COALESCE(n.category_name, b.category_name) AS category_name,
         n.month IS NOT NULL AS sold_now, b.month IS NOT NULL AS sold_before,
         COALESCE(n.profit, 0) AS profit, COALESCE(n.profit, 0) - COALESCE(b.profit, 0) AS change,
         COALESCE(n.units > 0 AND b.units > 0, FALSE) AS in_both, b.units AS u,
         b.profit * (n.units - b.units) AS volume, n.gross * b.units - b.gross * n.units AS price
  FROM s n FULL JOIN s b ON b.product_id = n.product_id AND b.month + INTERVAL 1 MONTH = n.month),
e AS (
  SELECT *, CASE WHEN in_both THEN sign(volume) * ((2 * abs(volume) + u) // (2 * u)) ELSE 0 END AS v,
         CASE WHEN in_both THEN sign(price) * ((2 * abs(price) + u) // (2 * u)) ELSE 0 END AS p
  FROM j)
SELECT month, category_name,
       (SUM(profit)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS gross_profit,
       (SUM(change)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS profit_change,
       (SUM(v)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS volume_effect,
       (SUM(p)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS price_effect,
       (SUM(CASE WHEN in_both THEN change - v - p ELSE 0 END)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS discount_effect,
       (SUM(CASE WHEN in_both THEN 0 ELSE change END)::DECIMAL(38,2) * 0.01)::DECIMAL(38,2) AS assortment_effect
FROM e GROUP BY month, category_name
HAVING bool_or(sold_now) AND bool_or(sold_before)
