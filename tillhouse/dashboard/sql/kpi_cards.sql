-- uses: sales_kpis, selection_panels, category_labels
SELECT k.selection, format('R$ {:,}', round_even(total_revenue, 0)::BIGINT) AS revenue_text,
       format('{:,}', total_orders) AS orders_text,
       format('R$ {:,}', round_even(k.avg_order_value, 0)::BIGINT) AS average_text,
       ifnull(label, '—') AS top_category
FROM sales_kpis k
LEFT JOIN selection_panels p ON p.selection = k.selection AND panel = 'category' AND position = 1
LEFT JOIN category_labels ON category = item
