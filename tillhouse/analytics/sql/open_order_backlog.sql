-- uses: stg_orders
WITH placed AS (
    SELECT purchased_at::DATE AS purchased, delivered_to_customer_at::DATE AS delivered,
           estimated_delivery_at::DATE AS promised
    FROM stg_orders
    WHERE purchased_at IS NOT NULL AND (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
)
SELECT full_date, count(purchased) AS open_orders, count(*) FILTER (promised < full_date) AS overdue_orders
FROM (SELECT unnest(generate_series(min(purchased), max(purchased), INTERVAL 1 DAY))::DATE AS full_date FROM placed)
LEFT JOIN placed ON purchased <= full_date AND full_date < ifnull(delivered, DATE '9999-12-31')
GROUP BY full_date
