-- uses: checked_columns, model_cells, check_unique, check_accepted_values
WITH checks AS (
    SELECT model, column_name, 'not_null' AS check_name FROM checked_columns
    UNION ALL SELECT model, column_name, 'unique' FROM checked_columns WHERE is_key
    UNION ALL VALUES
        ('stg_orders', 'order_status', 'accepted_values'), ('stg_order_payments', 'payment_type', 'accepted_values'),
        ('fact_orders', 'customer_key', 'relationships'), ('fact_orders', 'date_key', 'relationships')
), found AS (
    SELECT model, column_name, 'not_null' AS check_name FROM model_cells WHERE value IS NULL
    UNION ALL SELECT model, column_name, 'unique' FROM check_unique
    UNION ALL SELECT model, column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT 'fact_orders', 'customer_key', 'relationships'
              FROM fact_orders ANTI JOIN dim_customer USING (customer_key) WHERE customer_key IS NOT NULL
    UNION ALL SELECT 'fact_orders', 'date_key', 'relationships'
              FROM fact_orders ANTI JOIN dim_date USING (date_key) WHERE date_key IS NOT NULL
)
SELECT checks.*, count(found.model) AS failures, count(found.model) = 0 AS passed
FROM checks LEFT JOIN found USING (model, column_name, check_name)
GROUP BY ALL
