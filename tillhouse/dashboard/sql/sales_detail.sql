-- uses: categorized_sales
SELECT order_id, order_item_id, order_status, full_date, isodow(full_date) >= 6 AS is_weekend,
       customer_unique_id, state, category, price::DOUBLE AS price, freight_value::DOUBLE AS freight_value
FROM categorized_sales
