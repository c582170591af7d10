-- uses: sales
WITH grid AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS buyers, sum(price)::DOUBLE AS revenue
    FROM sales
    JOIN (SELECT customer_unique_id, min(month) AS cohort_month FROM sales GROUP BY ALL) USING (customer_unique_id)
    GROUP BY ALL
)
SELECT grid.*, grid.buyers / first_month.buyers AS retention
FROM grid JOIN (FROM grid WHERE months_since = 0) first_month USING (cohort_month)
