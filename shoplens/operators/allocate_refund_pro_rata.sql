-- Each return's refund split over its resolvable lines by line net value.
WITH lv AS (
  SELECT order_item_id,
         greatest(0, quantity * unit_price - COALESCE(discount_amount, 0)) AS weight
  FROM (SELECT DISTINCT * FROM order_items)
),
x AS (
  SELECT ri.return_item_id, ri.return_id, ri.order_item_id, CAST(lv.weight AS DECIMAL(38, 2)) AS weight,
         r.refund_amount AS amount,
         ROW_NUMBER() OVER (PARTITION BY ri.return_id ORDER BY ri.return_item_id) AS pos,
         COUNT(*) OVER (PARTITION BY ri.return_id) AS n,
         SUM(lv.weight) OVER (PARTITION BY ri.return_id) AS total
  FROM (SELECT DISTINCT * FROM return_items) ri
  JOIN lv ON lv.order_item_id = ri.order_item_id
  JOIN (SELECT DISTINCT * FROM order_returns) r ON r.return_id = ri.return_id
),
s AS (
  SELECT *,
         CASE WHEN pos < n THEN
           CASE WHEN total > 0 THEN
             CAST(((2 * CAST(amount * weight * 10000 AS HUGEINT) + CAST(total * 100 AS HUGEINT))
                   // (2 * CAST(total * 100 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01
           ELSE
             CAST(((2 * CAST(amount * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01
           END
         END AS share
  FROM x
),
a AS (
  SELECT *,
         CAST(CASE WHEN pos < n THEN share
                   ELSE amount - COALESCE(SUM(share) OVER (PARTITION BY return_id), 0) END
              AS DECIMAL(38, 2)) AS allocated
  FROM s
)
SELECT return_item_id, return_id, order_item_id, weight, allocated,
       CAST(greatest(0, allocated) AS DECIMAL(38, 2)) AS allocated_floor
FROM a
