-- Every value of every model as text.
-- uses: stg_orders, stg_customers, stg_products, stg_order_items, stg_order_payments
-- uses: dim_customer, dim_product, dim_date, fact_orders
SELECT 'stg_orders' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM stg_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_customers' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM stg_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_products' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM stg_products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_items' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM stg_order_items) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_order_payments' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM stg_order_payments) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_customer' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM dim_customer) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_product' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM dim_product) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_date' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM dim_date) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_orders' AS model, *
FROM (SELECT COLUMNS(*)::TEXT FROM fact_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
