-- uses: raw_sizes, raw_failure_cases
WITH observations AS (
    SELECT 'staging_orders' AS suite_name, 'expect_column_values_to_not_be_null' AS expectation_type, *
    FROM (SELECT count(*) - count(COLUMNS(['order_id', 'customer_id', 'order_purchase_timestamp'])) FROM raw_orders)
    UNPIVOT (observed FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_order_items', 'expect_column_values_to_not_be_null', *
    FROM (SELECT count(*) - count(COLUMNS(['order_id', 'product_id', 'price', 'freight_value'])) FROM raw_order_items)
    UNPIVOT (observed FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_order_payments', 'expect_column_values_to_not_be_null', *
    FROM (SELECT count(*) - count(COLUMNS(['order_id', 'payment_value'])) FROM raw_order_payments)
    UNPIVOT (observed FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT suite, expectation_type, column_name, count(failure_case)
    FROM (VALUES
        ('staging_orders', 'expect_column_values_to_be_unique', 'order_id', 'unique'),
        ('staging_orders', 'expect_column_values_to_be_in_set', 'order_status', 'in_set'),
        ('staging_order_payments', 'expect_column_values_to_be_in_set', 'payment_type', 'in_set')
    ) rules(suite, expectation_type, column_name, check_name)
    LEFT JOIN raw_failure_cases USING (suite, column_name, check_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'staging_order_items', 'expect_column_min_to_be_between', unnest(['price', 'freight_value']),
           unnest([min(price), min(freight_value)])
    FROM raw_order_items
    UNION ALL
    SELECT 'staging_order_payments', 'expect_column_min_to_be_between', 'payment_value', min(payment_value)
    FROM raw_order_payments
    UNION ALL
    SELECT suite, 'expect_table_row_count_to_be_between', NULL, n_rows FROM raw_sizes
)
SELECT *, CASE expectation_type WHEN 'expect_column_min_to_be_between' THEN ifnull(observed >= 0, false)
                                WHEN 'expect_table_row_count_to_be_between' THEN observed >= 1
                                ELSE observed = 0 END AS success
FROM observations
