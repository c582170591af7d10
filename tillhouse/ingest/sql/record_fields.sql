-- One row per record and header column, with the field's value in each type that it can be read as.
-- uses: split_records, missing_marks
SELECT *,
       if(regexp_full_match(bare, '[+-]?\d+'), try_cast(bare AS BIGINT), NULL) AS as_integer,
       if(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(bare AS DOUBLE), NULL) AS as_number,
       if(regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'),
          try_cast(bare AS TIMESTAMP), NULL) AS as_time
FROM (
    SELECT record_id, export_date, table_name, is_malformed, position, names[position] AS column_name,
           list_position(names, column_name) = position AS is_first,
           if(is_malformed OR fields[position] IN (FROM missing_marks), NULL, fields[position]) AS as_text,
           if(is_malformed, NULL, trim(fields[position], ' ')) AS bare
    FROM (SELECT *, generate_subscripts(names, 1)::INT AS position FROM split_records)
)
