-- Per (category of a returned line, normalized reason): returns and refunds.
WITH rc AS (
  SELECT DISTINCT ri.return_id, c.category_name
  FROM return_items ri
  JOIN (SELECT DISTINCT order_item_id, product_id FROM order_items) i
    ON i.order_item_id = ri.order_item_id
  JOIN products p ON p.product_id = i.product_id
  JOIN categories c ON c.category_id = p.category_id
),
h AS (
  SELECT DISTINCT return_id,
         lower(regexp_replace(split_part(reason, ':', 1), '^\s+|\s+$', '', 'g')) AS reason_label,
         refund_amount
  FROM order_returns
)
SELECT rc.category_name, h.reason_label,
       COUNT(*) AS return_count,
       CAST(SUM(h.refund_amount) AS DECIMAL(38, 2)) AS refund_total
FROM rc JOIN h ON h.return_id = rc.return_id
GROUP BY rc.category_name, h.reason_label
