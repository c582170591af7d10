-- uses: valid_values
WITH judged AS (
    SELECT 'raw_orders' AS table_name, order_id,
           count(order_id) OVER (PARTITION BY order_id) = 1 AND customer_id IS NOT NULL
           AND order_status IN (SELECT value FROM valid_values WHERE column_name = 'order_status') AS is_sound
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', order_id,
           order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0 AND freight_value >= 0
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', order_id,
           order_id IS NOT NULL AND payment_value >= 0
           AND payment_type IN (SELECT value FROM valid_values WHERE column_name = 'payment_type')
    FROM raw_order_payments
)
SELECT table_name, outcome, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM (
    SELECT *, CASE WHEN is_sound IS NOT TRUE THEN 'broken_rule'
                   WHEN order_id IN (SELECT order_id FROM judged WHERE table_name = 'raw_orders' AND is_sound)
                       THEN 'accepted'
                   ELSE 'no_accepted_order' END AS outcome
    FROM judged
) GROUP BY ALL
