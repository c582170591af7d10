SELECT * FROM raw_order_payments WHERE payment_value >= 0 AND NOT isnan(payment_value)
