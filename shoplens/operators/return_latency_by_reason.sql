-- Per normalized reason: returns of known orders and days from order to return.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
r AS (
  SELECT DISTINCT return_id, order_id, return_date,
         lower(regexp_replace(split_part(reason, ':', 1), '^\s+|\s+$', '', 'g')) AS reason_label
  FROM order_returns
),
j AS (
  SELECT r.reason_label,
         CAST(CAST(timezone('UTC', r.return_date) AS DATE) - CAST(timezone('UTC', o.order_date) AS DATE) AS BIGINT) AS days
  FROM r JOIN o ON o.order_id = r.order_id
),
a AS (SELECT reason_label, COUNT(*) AS returns, CAST(SUM(days) AS HUGEINT) AS total,
             MIN(days) AS min_days, MAX(days) AS max_days FROM j GROUP BY 1)
SELECT reason_label, returns,
       CAST(sign(total) * ((20 * abs(total) + returns) // (2 * returns)) AS DECIMAL(38, 0)) * 0.1 AS avg_days,
       CAST(min_days AS INTEGER) AS min_days, CAST(max_days AS INTEGER) AS max_days
FROM a
