SELECT update_id, changed_at, customer_id, customer_unique_id, trim(customer_zip_code_prefix, ' ') AS zip_code_prefix,
       CASE WHEN customer_city IS NOT NULL THEN coalesce(list_aggregate(
           [upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(trim(customer_city, ' '), '[\pL\pN]+|[^\pL\pN]+')],
           'string_agg', ''), '') END AS city,
       upper(trim(customer_state, ' ')) AS state
FROM customer_updates WHERE customer_id IS NOT NULL
