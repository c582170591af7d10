-- uses: sales
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS orders_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT customer_unique_id, ((SELECT max(full_date) FROM sales) - max(full_date))::INT AS recency_days,
           count(DISTINCT order_id) AS orders, sum(price)::DOUBLE AS revenue
    FROM sales WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
