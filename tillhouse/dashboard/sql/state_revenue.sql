-- uses: sales
SELECT state, row_number() OVER (ORDER BY sum(price) DESC, state NULLS LAST)::INT AS position,
       sum(price)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM sales GROUP BY state
