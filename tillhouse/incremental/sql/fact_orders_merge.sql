-- uses: orders_upsert, stg_order_items, stg_order_payments
SELECT md5(order_id || '-' || order_item_id) AS order_item_key, order_id, order_item_id, order_status,
       md5(c.customer_id) AS customer_key, md5(p.product_id) AS product_key,
       strftime(order_purchase_timestamp, '%Y%m%d')::INT AS date_key, price, freight_value,
       (SELECT sum(payment_value::DECIMAL(18, 2))::DOUBLE
        FROM stg_order_payments paid WHERE paid.order_id = i.order_id) AS payment_value
FROM stg_order_items i
JOIN orders_upsert o USING (order_id)
LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
