WITH items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, *, ifnull(price >= 0 AND freight_value >= 0, false) AS is_usable
    FROM raw_order_items
), facts AS (
    SELECT item, order_purchase_timestamp IS NOT NULL AS is_dated, c.customer_id
    FROM items i JOIN raw_orders o USING (order_id)
    LEFT JOIN raw_customers c ON c.customer_id = o.customer_id
    LEFT JOIN raw_products USING (product_id)
    WHERE is_usable
)
SELECT CASE WHEN NOT is_usable THEN 'bad_amount' WHEN n_facts IS NULL THEN 'no_order'
            WHEN NOT any_dated THEN 'no_date' WHEN n_sales IS NULL THEN 'no_customer'
            ELSE 'counted' END AS outcome,
       count(*) AS item_rows, ifnull(sum(price::DECIMAL(18, 2)), 0)::DOUBLE AS raw_revenue,
       ifnull(sum(n_facts), 0)::BIGINT AS fact_rows,
       ifnull(sum(price::DECIMAL(18, 2) * n_sales), 0)::DOUBLE AS dashboard_revenue
FROM items
LEFT JOIN (SELECT item, count(*) AS n_facts, bool_or(is_dated) AS any_dated FROM facts GROUP BY item) USING (item)
LEFT JOIN (SELECT item, count(*) AS n_sales FROM facts JOIN raw_customers USING (customer_id)
           WHERE is_dated GROUP BY item) USING (item)
GROUP BY ALL
