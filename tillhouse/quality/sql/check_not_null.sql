-- uses: fact_orders
SELECT * FROM (
    SELECT unnest([
               if(order_item_key IS NULL, 'order_item_key', NULL), if(order_id IS NULL, 'order_id', NULL),
               if(customer_key IS NULL, 'customer_key', NULL), if(date_key IS NULL, 'date_key', NULL),
               if(price IS NULL, 'price', NULL), if(freight_value IS NULL, 'freight_value', NULL)
           ]) AS column_name, order_id, order_item_id, order_status, price
    FROM fact_orders
) WHERE column_name IS NOT NULL
