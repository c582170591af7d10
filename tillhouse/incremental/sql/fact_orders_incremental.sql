-- Of several rows that one load offers for a key, the least is taken.
-- uses: fact_orders
SELECT *, CASE WHEN date_key < 20230901 THEN 1 WHEN date_key < 20240301 THEN 2
               WHEN date_key < 20240801 THEN 3 ELSE 4 END AS load_no
FROM fact_orders WHERE order_item_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_key
    ORDER BY load_no, order_id, order_item_id, order_status NULLS FIRST, customer_key NULLS FIRST,
             product_key NULLS FIRST, date_key NULLS FIRST, price, freight_value) = 1
