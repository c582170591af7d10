-- uses: record_fields
WITH required AS (
    SELECT 'orders' AS table_name, unnest(['order_id', 'customer_id', 'order_status']) AS column_name
    UNION ALL SELECT 'order_items', unnest(['order_id', 'product_id', 'price', 'freight_value'])
    UNION ALL SELECT 'order_payments', unnest(['order_id', 'payment_value', 'payment_type'])
), delivered AS (
    SELECT export_date, table_name, column_name, count(as_text) - count(as_number) AS not_numbers
    FROM record_fields WHERE is_first GROUP BY ALL
)
SELECT export_date, table_name, column_name, not_numbers IS NOT NULL AS present,
       if(column_name IN ('price', 'freight_value', 'payment_value'), not_numbers, NULL) AS n_unconvertible,
       present AND ifnull(n_unconvertible, 0) = 0 AS passed
FROM (SELECT DISTINCT export_date, table_name FROM export_records)
JOIN required USING (table_name)
LEFT JOIN delivered USING (export_date, table_name, column_name)
