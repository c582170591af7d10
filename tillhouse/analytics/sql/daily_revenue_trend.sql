-- uses: sales
WITH days AS (
    SELECT full_date, ifnull(sum(price), 0) AS amount, count(DISTINCT order_id) AS orders
    FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM sales)
    LEFT JOIN sales USING (full_date)
    GROUP BY full_date
)
SELECT full_date, amount::DOUBLE AS revenue, orders,
       (SELECT sum(amount)::DOUBLE FROM days WHERE full_date BETWEEN d.full_date - 6 AND d.full_date) AS revenue_7d,
       (SELECT sum(amount)::DOUBLE FROM days
        WHERE full_date BETWEEN date_trunc('month', d.full_date) AND d.full_date) AS revenue_mtd,
       (SELECT amount::DOUBLE FROM days WHERE full_date = d.full_date - 364) AS revenue_last_year
FROM days d
