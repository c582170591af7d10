-- uses: sales
SELECT product_id, row_number() OVER best_first AS position, count(*) AS units, sum(price)::DOUBLE AS revenue,
       (sum(sum(price)) OVER best_first)::DOUBLE / nullif(sum(sum(price)) OVER (), 0) AS running_share
FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
WINDOW best_first AS (ORDER BY sum(price) DESC, product_id)
