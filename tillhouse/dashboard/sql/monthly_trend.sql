-- uses: sales
SELECT month, sum(price)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders FROM sales GROUP BY month
