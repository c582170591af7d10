-- uses: csv_infer_types, consecutive_files
WITH types AS (
    SELECT table_name, export_date AS day, column_name, arg_min(data_type, position) AS data_type
    FROM csv_infer_types GROUP BY ALL
), sides AS (
    FROM consecutive_files JOIN types USING (table_name)
)
SELECT table_name, export_date, column_name, previous_date,
       CASE WHEN o.data_type IS NULL THEN 'added' WHEN n.data_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       o.data_type AS old_type, n.data_type AS new_type
FROM (FROM sides WHERE day = previous_date) o
FULL JOIN (FROM sides WHERE day = export_date) n USING (table_name, export_date, previous_date, column_name)
WHERE o.data_type IS DISTINCT FROM n.data_type
