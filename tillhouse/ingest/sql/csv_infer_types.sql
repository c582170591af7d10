-- uses: record_fields
SELECT export_date, table_name, position, column_name,
       CASE WHEN (table_name, column_name) = ('customers', 'customer_zip_code_prefix') THEN 'text'
            WHEN (table_name, column_name) = ('order_items', 'shipping_limit_date')
                 OR table_name = 'orders' AND column_name IN (
                     'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                     'order_delivered_customer_date', 'order_estimated_delivery_date')
                THEN if(times = filled, 'timestamp', 'text')
            WHEN filled = 0 THEN 'double'
            WHEN integers = records THEN 'bigint'
            WHEN numbers = filled THEN 'double'
            WHEN booleans = records THEN 'boolean'
            ELSE 'text' END AS data_type,
       records - filled AS n_null
FROM (
    SELECT export_date, table_name, position, column_name, count(*) FILTER (NOT is_malformed) AS records,
           count(as_text) AS filled, count(as_integer) AS integers, count(as_number) AS numbers,
           count(as_time) AS times, count(*) FILTER (lower(as_text) IN ('true', 'false')) AS booleans
    FROM record_fields GROUP BY ALL
)
