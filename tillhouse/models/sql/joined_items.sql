-- The rows of the fact table, under their natural ids.
-- uses: stg_order_items, stg_orders
SELECT i.*, o.order_status, o.purchased_at::DATE AS full_date,
       c.customer_id AS known_customer, p.product_id AS known_product
FROM stg_order_items i
JOIN stg_orders o USING (order_id)
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
