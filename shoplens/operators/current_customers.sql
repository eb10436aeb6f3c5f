-- The latest version of every customer, with its number of versions.
WITH v AS (SELECT DISTINCT * FROM customers),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn,
         COUNT(*) OVER (PARTITION BY customer_id) AS versions
  FROM v
)
SELECT customer_id, full_name, email, city, created_at, updated_at, versions
FROM r WHERE rn = 1
