-- Every customer version with its validity interval and a current flag.
WITH v AS (SELECT DISTINCT * FROM customers)
SELECT customer_id, full_name, email, city, created_at,
       updated_at AS valid_from,
       LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current
FROM v
