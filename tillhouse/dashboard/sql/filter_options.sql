-- uses: stg_customers
SELECT state, row_number() OVER (ORDER BY state NULLS LAST)::INT AS position,
       (SELECT min(order_purchase_timestamp)::DATE FROM raw_orders) AS first_date,
       (SELECT max(order_purchase_timestamp)::DATE FROM raw_orders) AS last_date
FROM stg_customers GROUP BY state
