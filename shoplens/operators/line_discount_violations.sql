-- Distinct lines whose discount exceeds quantity x unit price.
SELECT DISTINCT order_item_id, order_id, quantity, unit_price, discount_amount,
       CAST(quantity * unit_price AS DECIMAL(38, 2)) AS gross_amount
FROM (SELECT DISTINCT * FROM order_items)
WHERE discount_amount > quantity * unit_price
