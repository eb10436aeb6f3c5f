-- Returns whose header refund differs from the sum of their lines' refunds.
WITH l AS (SELECT return_id, SUM(refund_amount) AS s, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM return_items) GROUP BY return_id)
SELECT r.return_id, r.refund_amount,
       CAST(COALESCE(l.s, 0) AS DECIMAL(38, 2)) AS lines_refund,
       COALESCE(l.n, 0) AS lines,
       CAST(r.refund_amount - COALESCE(l.s, 0) AS DECIMAL(38, 2)) AS difference
FROM (SELECT DISTINCT * FROM order_returns) r
LEFT JOIN l ON l.return_id = r.return_id
WHERE r.refund_amount <> COALESCE(l.s, 0)
