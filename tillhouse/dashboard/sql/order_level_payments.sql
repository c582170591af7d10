-- uses: fact_orders
SELECT count(*) AS orders, count(payment_value) AS paid_orders,
       ifnull(sum(payment_value::DECIMAL(18, 2)), 0)::DOUBLE AS total_payments
FROM (SELECT DISTINCT order_id, payment_value FROM fact_orders)
