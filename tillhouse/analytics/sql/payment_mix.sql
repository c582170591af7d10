-- uses: stg_order_payments, stg_orders
SELECT month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders, sum(paid)::DOUBLE AS amount,
       sum(paid)::DOUBLE / nullif(sum(sum(paid)) OVER (PARTITION BY month), 0) AS share,
       avg(payment_installments) AS mean_installments
FROM (
    SELECT *, date_trunc('month', purchased_at)::DATE AS month, payment_value::DECIMAL(18, 2) AS paid
    FROM stg_order_payments JOIN stg_orders USING (order_id) WHERE purchased_at IS NOT NULL
) GROUP BY month, payment_type
