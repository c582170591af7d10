-- uses: stg_order_items, stg_orders
SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
       sum(price::DECIMAL(18, 2))::DOUBLE AS revenue, sum(freight_value::DECIMAL(18, 2))::DOUBLE AS freight,
       count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
       avg((delivered_to_carrier_at > ship_limit_at)::INT) AS late_share
FROM stg_order_items JOIN stg_orders USING (order_id)
GROUP BY seller_id
