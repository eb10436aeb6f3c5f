-- Values of unique columns held by several distinct rows (current customer versions only).
WITH cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM (SELECT DISTINCT * FROM customers))
  WHERE rn = 1
)
SELECT 'customers' AS table_name, 'email' AS column_name, email AS shared_value, COUNT(*) AS row_count
FROM cur WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'categories', 'category_name', category_name, COUNT(*)
FROM (SELECT DISTINCT * FROM categories) WHERE category_name IS NOT NULL GROUP BY category_name HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', 'sku', sku, COUNT(*)
FROM (SELECT DISTINCT * FROM products) WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_returns', 'order_id', CAST(order_id AS VARCHAR), COUNT(*)
FROM (SELECT DISTINCT * FROM order_returns) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
