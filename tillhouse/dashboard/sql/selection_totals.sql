-- uses: selected_sales
SELECT selection, ifnull(sum(price), 0) AS revenue, ifnull(sum(freight_value), 0) AS freight,
       count(DISTINCT order_id) AS orders
FROM saved_selections
LEFT JOIN (FROM selected_sales WHERE category IS NULL) USING (selection)
GROUP BY selection
