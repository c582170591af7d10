SELECT table_name, export_date, lag(export_date) OVER (PARTITION BY table_name ORDER BY export_date) AS previous_date
FROM (SELECT DISTINCT table_name, export_date FROM export_records)
QUALIFY previous_date IS NOT NULL
