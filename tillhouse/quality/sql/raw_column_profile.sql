WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_payments' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ifnull(sum(n), 0)::BIGINT AS n_rows,
       ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null, count(value) AS n_distinct,
       ifnull(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       min(if(data_type IN ('BIGINT', 'DOUBLE'), value, NULL)::DOUBLE) AS min_number,
       max(if(data_type IN ('BIGINT', 'DOUBLE'), value, NULL)::DOUBLE) AS max_number,
       min(if(data_type = 'TIMESTAMP', value, NULL)::TIMESTAMP) AS min_time,
       max(if(data_type = 'TIMESTAMP', value, NULL)::TIMESTAMP) AS max_time,
       max(if(data_type = 'VARCHAR', length(value), NULL))::INT AS max_length
FROM information_schema.columns
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_products', 'raw_order_items', 'raw_order_payments')
GROUP BY ALL
