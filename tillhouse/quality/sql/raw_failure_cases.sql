-- uses: raw_sizes, valid_values
WITH cells AS (
    SELECT 'staging_orders' AS suite, unnest(['order_id', 'customer_id', 'order_status']) AS column_name,
           unnest([order_id, customer_id, order_status]) AS value
    FROM raw_orders
    UNION ALL
    SELECT 'staging_order_items', unnest(['order_id', 'product_id', 'price', 'freight_value']),
           unnest([order_id, product_id, printf('%.2f', price), printf('%.2f', freight_value)])
    FROM raw_order_items
    UNION ALL
    SELECT 'staging_order_payments', unnest(['order_id', 'payment_value', 'payment_type']),
           unnest([order_id, printf('%.2f', payment_value), payment_type])
    FROM raw_order_payments
)
SELECT suite, 'not_null' AS check_name, column_name, value AS failure_case FROM cells WHERE value IS NULL
UNION ALL
SELECT 'staging_orders', 'unique', 'order_id', order_id FROM raw_orders
QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1
UNION ALL
SELECT suite, 'in_set', column_name, value FROM cells ANTI JOIN valid_values USING (column_name, value)
WHERE column_name IN ('order_status', 'payment_type') AND value IS NOT NULL
UNION ALL
SELECT suite, 'at_least_zero', column_name, value FROM cells
WHERE column_name IN ('price', 'freight_value', 'payment_value') AND try_cast(value AS DOUBLE) < 0
UNION ALL
SELECT suite, 'not_empty', NULL, NULL FROM raw_sizes WHERE n_rows = 0
