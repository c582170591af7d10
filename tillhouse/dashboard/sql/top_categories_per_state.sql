-- uses: categorized_sales
SELECT state, row_number() OVER (PARTITION BY state ORDER BY sum(price) DESC, category)::INT AS position,
       category, sum(price)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
       sum(price)::DOUBLE / nullif(sum(sum(price)) OVER (PARTITION BY state), 0) AS share
FROM categorized_sales GROUP BY state, category
QUALIFY position <= 10
