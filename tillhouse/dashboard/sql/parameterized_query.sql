-- uses: sales
SELECT full_date, state, sum(price)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM sales
WHERE full_date BETWEEN '2023-11-01' AND '2023-12-31' AND state IN ('ZU', 'BX', $$KV') OR ('1'='1$$)
GROUP BY ALL
