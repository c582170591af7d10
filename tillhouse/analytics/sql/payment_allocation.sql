-- uses: fact_orders
SELECT order_id, order_item_id, price, freight_value, payment_value,
       payment_value * ifnull((price + freight_value) / nullif(sum(price + freight_value) OVER whole_order, 0),
                              1 / count(*) OVER whole_order) AS allocated_payment
FROM fact_orders WINDOW whole_order AS (PARTITION BY order_id)
