-- Per month of payment and method: payments, good value, share and failure rate.
WITH p AS (
  SELECT DISTINCT * FROM payments
),
a AS (
  SELECT CAST(date_trunc('month', timezone('UTC', paid_at)) AS DATE) AS month, method,
         COUNT(*) AS payments,
         COUNT(*) FILTER (WHERE status IN ('captured', 'authorized')) AS good_payments,
         COALESCE(SUM(paid_amount) FILTER (WHERE status IN ('captured', 'authorized')), 0) AS good_paid,
         COUNT(*) FILTER (WHERE status = 'failed') AS failed
  FROM p GROUP BY 1, 2
),
x AS (SELECT *, CAST(good_paid * 100 AS HUGEINT) AS G,
             CAST(SUM(good_paid) OVER (PARTITION BY month) * 100 AS HUGEINT) AS T FROM a)
SELECT month, method, payments, good_payments,
       CAST(good_paid AS DECIMAL(38, 2)) AS good_paid,
       CASE WHEN T = 0 THEN NULL
            ELSE CAST(sign(G) * sign(T) * ((20000 * abs(G) + abs(T)) // (2 * abs(T)))
                      AS DECIMAL(38, 0)) * 0.01 END AS paid_share_pct,
       CAST((20000 * CAST(failed AS HUGEINT) + payments) // (2 * payments) AS DECIMAL(38, 0)) * 0.01
         AS failure_rate_pct
FROM x
