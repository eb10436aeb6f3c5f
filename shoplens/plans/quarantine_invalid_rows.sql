-- Every distinct order line with the first rule it breaks (null when valid).
WITH l AS (SELECT DISTINCT * FROM order_items),
k AS (SELECT order_item_id FROM l WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT l.*,
       CASE
         WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
              OR unit_price IS NULL OR discount_amount IS NULL OR created_at IS NULL THEN 'not_null'
         WHEN NOT (quantity > 0) THEN 'quantity'
         WHEN unit_price < 0 OR discount_amount < 0 THEN 'price'
         WHEN discount_amount > quantity * unit_price THEN 'discount'
         WHEN order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'order'
         WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'product'
         WHEN order_item_id IN (SELECT order_item_id FROM k) THEN 'duplicate_key'
       END AS rule
FROM l
