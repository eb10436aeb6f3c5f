-- Customers gained, kept, won back and lost per calendar month, with their revenue.
WITH o AS (SELECT DISTINCT order_id, customer_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders WHERE status = 'completed'),
p AS (SELECT order_id, SUM(paid_amount) AS paid
      FROM (SELECT DISTINCT * FROM payments) WHERE status IN ('captured', 'authorized') GROUP BY order_id),
r AS (SELECT order_id, SUM(refund_amount) AS refunded FROM (SELECT DISTINCT * FROM order_returns) GROUP BY order_id),
a AS (SELECT customer_id, month, SUM(COALESCE(paid, 0) - COALESCE(refunded, 0)) AS net
      FROM o LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id) GROUP BY ALL),
f AS (SELECT a.*, (SELECT MIN(b.month) FROM a b WHERE b.customer_id IS NOT DISTINCT FROM a.customer_id) AS first_month,
             EXISTS (FROM a b WHERE b.customer_id IS NOT DISTINCT FROM a.customer_id
                     AND b.month = a.month - INTERVAL 1 MONTH) AS was_active,
             EXISTS (FROM a b WHERE b.customer_id IS NOT DISTINCT FROM a.customer_id
                     AND b.month = a.month + INTERVAL 1 MONTH) AS stays
      FROM a),
m AS (SELECT UNNEST(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month FROM a)
SELECT m.month, COUNT(f.month) AS active_customers,
       COUNT(*) FILTER (f.month = first_month) AS new_customers,
       COUNT(*) FILTER (was_active) AS retained_customers,
       COUNT(*) FILTER (f.month > first_month AND NOT was_active) AS reactivated_customers,
       (SELECT COUNT(*) FROM f g WHERE g.month = m.month - INTERVAL 1 MONTH AND NOT g.stays) AS lost_customers,
       COALESCE(SUM(net) FILTER (f.month = first_month), 0)::DECIMAL(38,2) AS new_revenue,
       COALESCE(SUM(net) FILTER (f.month > first_month), 0)::DECIMAL(38,2) AS returning_revenue
FROM m LEFT JOIN f ON f.month = m.month
GROUP BY m.month
