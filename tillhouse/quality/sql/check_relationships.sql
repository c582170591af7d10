-- uses: stg_orders, stg_order_items, stg_order_payments
SELECT * FROM (
    SELECT 'stg_orders' AS model, 'customer_id' AS column_name, customer_id AS from_field
    FROM stg_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'stg_order_items', 'order_id', order_id FROM stg_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'stg_order_items', 'product_id', product_id FROM stg_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'stg_order_payments', 'order_id', order_id FROM stg_order_payments ANTI JOIN raw_orders USING (order_id)
) WHERE from_field IS NOT NULL
