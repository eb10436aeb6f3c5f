-- Per order month: season factor, expected cancel rate and observed cancel rate.
WITH o AS (
  SELECT DISTINCT order_id, status,
         CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS month
  FROM shop_orders
),
m AS (
  SELECT month,
         COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         COUNT(*) FILTER (WHERE status IN ('completed', 'cancelled')) AS decided
  FROM o GROUP BY month
),
f AS (
  SELECT *, CASE WHEN month(month) IN (11, 12) THEN 1.25
                 WHEN month(month) IN (9, 10) THEN 1.10
                 WHEN month(month) IN (1, 2) THEN 0.95
                 ELSE 1.00 END::DOUBLE AS season_factor
  FROM m
)
SELECT month, season_factor,
       greatest(0.02, least(0.15, 0.07 / season_factor))::DOUBLE AS expected_cancel_rate,
       CASE WHEN decided > 0 THEN cancelled / decided END::DOUBLE AS observed_cancel_rate
FROM f
