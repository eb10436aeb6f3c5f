-- Per first-purchase cohort: customers, repeat customers and days to the second order.
WITH o AS (SELECT DISTINCT customer_id, order_id, order_date FROM shop_orders WHERE status = 'completed'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn FROM o),
f AS (SELECT customer_id, order_date AS first_date FROM r WHERE rn = 1),
s AS (SELECT customer_id, order_date AS second_date FROM r WHERE rn = 2),
b AS (
  SELECT CAST(date_trunc('month', timezone('UTC', f.first_date)) AS DATE) AS cohort_month,
         CAST(CAST(timezone('UTC', s.second_date) AS DATE) - CAST(timezone('UTC', f.first_date) AS DATE) AS BIGINT) AS days
  FROM f LEFT JOIN s ON s.customer_id = f.customer_id
),
a AS (
  SELECT cohort_month, COUNT(*) AS customers, COUNT(days) AS repeat_customers,
         CAST(SUM(days) AS HUGEINT) AS total_days,
         COUNT(*) FILTER (WHERE days <= 30) AS within_30,
         COUNT(*) FILTER (WHERE days <= 90) AS within_90
  FROM b GROUP BY cohort_month
)
SELECT cohort_month, customers, repeat_customers,
       CASE WHEN repeat_customers = 0 THEN NULL
            ELSE CAST((20 * total_days + repeat_customers) // (2 * repeat_customers) AS DECIMAL(38, 0)) * 0.1
       END AS avg_days_to_second,
       CAST((20000 * CAST(within_30 AS HUGEINT) + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01
         AS repeat_within_30d_pct,
       CAST((20000 * CAST(within_90 AS HUGEINT) + customers) // (2 * customers) AS DECIMAL(38, 0)) * 0.01
         AS repeat_within_90d_pct
FROM a
