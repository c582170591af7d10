SELECT order_id, rule, (epoch_us(stage) - epoch_us(next_stage)) / 1e6 AS gap_seconds
FROM (
    SELECT order_id,
           unnest(['approved_before_purchase', 'shipped_before_approval', 'delivered_before_shipping']) AS rule,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date]) AS stage,
           unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]) AS next_stage
    FROM raw_orders
) WHERE next_stage < stage
UNION ALL
SELECT order_id, 'delivered_without_time', NULL FROM raw_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
