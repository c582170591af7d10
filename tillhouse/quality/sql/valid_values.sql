-- The shop's order statuses and payment types.
SELECT 'order_status' AS column_name, unnest(
    ['delivered', 'shipped', 'canceled', 'unavailable', 'processing', 'created', 'approved', 'invoiced']) AS value
UNION ALL SELECT 'payment_type', unnest(['credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'])
