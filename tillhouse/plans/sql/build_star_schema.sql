-- uses: model_keys
SELECT m.model, layer, kind, count(k.model) AS n_rows, n_columns, count(DISTINCT key) AS n_keys
FROM (VALUES
    ('stg_orders', 'staging', 'view', 8), ('stg_customers', 'staging', 'view', 5),
    ('stg_products', 'staging', 'view', 9), ('stg_order_items', 'staging', 'view', 7),
    ('stg_order_payments', 'staging', 'view', 5), ('dim_customer', 'warehouse', 'table', 6),
    ('dim_product', 'warehouse', 'table', 8), ('dim_date', 'warehouse', 'table', 10),
    ('fact_orders', 'warehouse', 'table', 10)
) m(model, layer, kind, n_columns)
LEFT JOIN model_keys k ON k.model = m.model
GROUP BY ALL
