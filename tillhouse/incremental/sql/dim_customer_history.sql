-- uses: stg_customers, staged_customer_updates
WITH sightings AS (
    SELECT customer_id, NULL::TIMESTAMP AS valid_from, zip_code_prefix, city, state
    FROM stg_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY zip_code_prefix NULLS LAST, city NULLS LAST, state NULLS LAST) = 1
    UNION ALL
    SELECT customer_id, changed_at, zip_code_prefix, city, state FROM staged_customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), moves AS (
    FROM sightings
    QUALIFY [zip_code_prefix, city, state] IS DISTINCT FROM
        lag([zip_code_prefix, city, state]) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_order::INT AS version, zip_code_prefix, city, state, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM moves WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
