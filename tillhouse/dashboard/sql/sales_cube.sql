-- uses: categorized_sales
SELECT grouping(month) = 0 AS by_month, grouping(state) = 0 AS by_state, grouping(category) = 0 AS by_category,
       month, state, category, ifnull(sum(price), 0)::DOUBLE AS revenue,
       ifnull(sum(freight_value), 0)::DOUBLE AS freight, count(DISTINCT order_id) AS orders
FROM categorized_sales GROUP BY CUBE (month, state, category)
