-- uses: model_cells, checked_columns
SELECT model, column_name, value AS unique_field, count(*) AS n_records
FROM model_cells JOIN checked_columns USING (model, column_name)
WHERE is_key AND value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
