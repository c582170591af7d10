-- Each archived record with its unquoted fields and the normalised names of its header.
SELECT *, NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),)+')
          OR len(fields) > len(names) AS is_malformed
FROM (
    SELECT *,
           [replace(lower(regexp_replace(trim(name, '"'), '^\s+|\s+$', '', 'g')), ' ', '_')
            FOR name IN regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS names,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM export_records
)
