-- (return, payment) pairs of one order where the refund exceeds paid + 0.01.
SELECT COUNT(*) AS refund_overpaid
FROM (SELECT DISTINCT * FROM order_returns) r
JOIN (SELECT DISTINCT * FROM payments) p ON p.order_id = r.order_id
WHERE r.refund_amount > p.paid_amount + 0.01
