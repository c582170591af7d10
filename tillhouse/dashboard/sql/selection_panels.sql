-- uses: selected_sales, selection_totals
WITH entries AS (
    SELECT 'month' AS panel, strftime(month, '%Y-%m') AS item, * FROM selected_sales WHERE category IS NULL
    UNION ALL SELECT 'state', state, * FROM selected_sales WHERE category IS NULL
    UNION ALL SELECT 'category', category, * FROM selected_sales WHERE category IS NOT NULL
), totals AS (
    SELECT selection, panel, item, sum(price) AS amount, sum(freight_value) AS freight,
           count(DISTINCT order_id) AS orders
    FROM entries GROUP BY ALL
    UNION ALL SELECT selection, 'total', 'all', revenue, freight, orders FROM selection_totals
)
SELECT selection, panel, item,
       row_number() OVER (PARTITION BY selection, panel
                          ORDER BY if(panel = 'month', 0, amount) DESC, item NULLS LAST)::INT AS position,
       amount::DOUBLE AS revenue, freight::DOUBLE AS freight, orders,
       amount::DOUBLE / nullif(orders, 0) AS avg_order_value
FROM totals
QUALIFY panel <> 'category' OR position <= 10
