-- Normalized emails held by two or more current customers.
WITH v AS (SELECT DISTINCT * FROM customers),
cur AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM v)
  WHERE rn = 1 AND email IS NOT NULL
)
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized,
       COUNT(DISTINCT customer_id) AS customers,
       MIN(customer_id) AS min_customer_id
FROM cur
GROUP BY 1
HAVING COUNT(DISTINCT customer_id) >= 2
