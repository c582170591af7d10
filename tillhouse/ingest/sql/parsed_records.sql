-- One row per well-formed record, with its values by column name in one map per type.
-- uses: record_fields
SELECT record_id, export_date, table_name,
       map_from_entries(list((column_name, as_text))) AS texts,
       map_from_entries(list((column_name, as_integer))) AS integers,
       map_from_entries(list((column_name, as_number))) AS numbers,
       map_from_entries(list((column_name, as_time))) AS times
FROM record_fields WHERE is_first AND NOT is_malformed
GROUP BY ALL
