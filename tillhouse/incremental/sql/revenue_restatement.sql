-- uses: sales, orders_upsert, stg_order_items
WITH restated AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, order_id, price::DECIMAL(18, 2) AS price
    FROM stg_order_items i
    JOIN orders_upsert o USING (order_id)
    JOIN raw_customers keyed ON keyed.customer_id = o.customer_id
    JOIN raw_customers described ON described.customer_id = o.customer_id
    LEFT JOIN raw_products p ON p.product_id = i.product_id
    WHERE order_purchase_timestamp IS NOT NULL
),
earlier AS (SELECT month, sum(price) AS revenue, count(DISTINCT order_id) AS orders FROM sales GROUP BY month),
later AS (SELECT month, sum(price) AS revenue, count(DISTINCT order_id) AS orders FROM restated GROUP BY month)
SELECT month,
       ifnull(earlier.revenue, 0)::DOUBLE AS reported_revenue,
       ifnull(later.revenue, 0)::DOUBLE AS restated_revenue,
       (ifnull(later.revenue, 0) - ifnull(earlier.revenue, 0))::DOUBLE AS revenue_change,
       ifnull(earlier.orders, 0) AS reported_orders,
       ifnull(later.orders, 0) AS restated_orders
FROM earlier FULL JOIN later USING (month)
