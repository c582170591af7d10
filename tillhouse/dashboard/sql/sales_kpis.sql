-- uses: selection_totals
SELECT selection, revenue::DOUBLE AS total_revenue, orders AS total_orders, freight::DOUBLE AS total_freight,
       revenue::DOUBLE / nullif(orders, 0) AS avg_order_value
FROM selection_totals
