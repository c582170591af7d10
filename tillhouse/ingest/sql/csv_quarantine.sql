-- uses: split_records, record_fields
WITH unreadable AS (
    SELECT record_id, arg_min(f.column_name, f.position) AS leftmost
    FROM record_fields f
    JOIN information_schema.columns c ON c.table_name = 'raw_' || f.table_name AND c.column_name = f.column_name
    WHERE as_text IS NOT NULL AND CASE c.data_type
        WHEN 'BIGINT' THEN as_integer IS NULL WHEN 'DOUBLE' THEN as_number IS NULL
        WHEN 'TIMESTAMP' THEN as_time IS NULL END
    GROUP BY record_id
)
SELECT export_date, table_name,
       CASE WHEN table_name NOT IN ('orders', 'customers', 'products', 'order_items', 'order_payments')
                THEN 'unknown_file'
            WHEN is_malformed THEN 'malformed' WHEN len(fields) < len(names) THEN 'short'
            WHEN leftmost IS NOT NULL THEN 'bad_value' END AS reason,
       if(reason = 'bad_value', leftmost, NULL) AS column_name, record_text
FROM split_records LEFT JOIN unreadable USING (record_id)
WHERE reason IS NOT NULL
