SELECT 'staging_orders' AS suite, count(*) AS n_rows FROM raw_orders
UNION ALL SELECT 'staging_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'staging_order_payments', count(*) FROM raw_order_payments
