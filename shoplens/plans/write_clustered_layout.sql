-- Stored orders per order-month partition, repeats kept.
SELECT CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS order_month, COUNT(*) AS row_count
FROM shop_orders
GROUP BY 1
