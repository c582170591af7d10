-- uses: categorized_sales, category_labels
SELECT row_number() OVER (ORDER BY sum(price) DESC, s.category)::INT AS position, label AS category,
       sum(price)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM categorized_sales s JOIN category_labels USING (category)
GROUP BY s.category, label
QUALIFY position <= 10
