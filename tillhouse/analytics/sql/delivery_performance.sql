-- uses: stg_orders, stg_customers
SELECT date_trunc('month', purchased_at)::DATE AS month, state, count(*) AS deliveries,
       count(*) FILTER (delivered_to_customer_at::DATE > estimated_delivery_at::DATE) AS late,
       avg(days_taken) AS mean_days, median(days_taken) AS median_days
FROM (SELECT *, (epoch_us(delivered_to_customer_at) - epoch_us(purchased_at)) / 86400e6 AS days_taken FROM stg_orders)
LEFT JOIN stg_customers USING (customer_id)
WHERE order_status = 'delivered' AND days_taken IS NOT NULL AND estimated_delivery_at IS NOT NULL
GROUP BY ALL
