SELECT * RENAME (shipping_limit_date AS ship_limit_at)
FROM raw_order_items
WHERE price >= 0 AND freight_value >= 0 AND NOT isnan(price + freight_value)
