-- Per customer with a completed order: the first one and its cohort.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status = 'completed'),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn,
         COUNT(*) OVER (PARTITION BY customer_id) AS completed_orders
  FROM o
)
SELECT customer_id, order_id AS first_order_id, order_date AS first_order_date,
       CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS cohort_month,
       channel AS first_channel, completed_orders
FROM r WHERE rn = 1
