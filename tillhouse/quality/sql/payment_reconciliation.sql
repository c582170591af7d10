-- uses: stg_order_items, stg_order_payments
SELECT order_id, b.amount::DOUBLE AS billed, p.amount::DOUBLE AS paid, (p.amount - b.amount)::DOUBLE AS difference,
       CASE WHEN p.amount IS NULL THEN 'unpaid' WHEN b.amount IS NULL THEN 'no_items'
            WHEN p.amount > b.amount THEN 'overpaid' WHEN p.amount < b.amount THEN 'underpaid'
            ELSE 'balanced' END AS outcome
FROM (SELECT order_id, sum(price::DECIMAL(18, 2)) + sum(freight_value::DECIMAL(18, 2)) AS amount
      FROM stg_order_items GROUP BY order_id) b
FULL JOIN (SELECT order_id, sum(payment_value::DECIMAL(18, 2)) AS amount
           FROM stg_order_payments GROUP BY order_id) p USING (order_id)
WHERE order_id IS NOT NULL
