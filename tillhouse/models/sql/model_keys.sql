-- One row per row of each model, with its first column as text.
-- uses: stg_orders, stg_customers, stg_products, stg_order_items, stg_order_payments
-- uses: dim_customer, dim_product, dim_date, fact_orders
SELECT 'stg_orders' AS model, order_id AS key FROM stg_orders
UNION ALL SELECT 'stg_customers', customer_id FROM stg_customers
UNION ALL SELECT 'stg_products', product_id FROM stg_products
UNION ALL SELECT 'stg_order_items', order_id FROM stg_order_items
UNION ALL SELECT 'stg_order_payments', order_id FROM stg_order_payments
UNION ALL SELECT 'dim_customer', customer_key FROM dim_customer
UNION ALL SELECT 'dim_product', product_key FROM dim_product
UNION ALL SELECT 'dim_date', date_key::TEXT FROM dim_date
UNION ALL SELECT 'fact_orders', order_item_key FROM fact_orders
