-- The model columns that must not be null; keys must also be unique.
SELECT model, column_name, list_contains(keys, column_name) AS is_key
FROM (
    SELECT model, keys, unnest(keys || others) AS column_name
    FROM (VALUES
        ('stg_orders', ['order_id'], ['customer_id', 'order_status']),
        ('stg_customers', ['customer_id'], ['customer_unique_id', 'state']),
        ('stg_products', ['product_id'], ['category_name']),
        ('stg_order_items', [], ['order_id', 'order_item_id', 'product_id', 'price', 'freight_value']),
        ('stg_order_payments', [], ['order_id', 'payment_value', 'payment_type']),
        ('dim_customer', ['customer_key', 'customer_id'], ['state']),
        ('dim_product', ['product_key', 'product_id'], ['category_name']),
        ('dim_date', ['date_key', 'full_date'], []),
        ('fact_orders', ['order_item_key'], ['order_id', 'customer_key', 'date_key', 'price', 'freight_value'])
    ) checked(model, keys, others)
)
