-- Dated facts joined back to the customer dimension, with exact amounts.
-- uses: joined_items, stg_customers
SELECT f.* REPLACE (price::DECIMAL(18, 2) AS price, freight_value::DECIMAL(18, 2) AS freight_value),
       date_trunc('month', full_date)::DATE AS month, c.customer_unique_id, c.state
FROM joined_items f
JOIN stg_customers c ON c.customer_id = f.known_customer
WHERE full_date IS NOT NULL
