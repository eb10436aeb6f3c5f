-- Orders holding two or more distinct good payments.
SELECT order_id, COUNT(*) AS good_payments, CAST(SUM(paid_amount) AS DECIMAL(38, 2)) AS paid_total
FROM (SELECT DISTINCT * FROM payments WHERE status IN ('captured', 'authorized'))
GROUP BY order_id
HAVING COUNT(*) >= 2
