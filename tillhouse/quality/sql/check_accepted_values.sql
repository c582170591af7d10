-- uses: stg_orders, stg_order_payments, valid_values
SELECT model, column_name, value AS value_field, count(*) AS n_records
FROM (
    SELECT 'stg_orders' AS model, 'order_status' AS column_name, order_status AS value FROM stg_orders
    UNION ALL SELECT 'stg_order_payments', 'payment_type', payment_type FROM stg_order_payments
) ANTI JOIN valid_values USING (column_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
