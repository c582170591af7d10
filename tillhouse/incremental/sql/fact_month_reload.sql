-- uses: fact_orders, fact_orders_merge
SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month, order_status, count(*) AS n_rows,
       count(DISTINCT order_id) AS orders, sum(price::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (
    FROM fact_orders WHERE date_key IS NULL OR date_key NOT BETWEEN 20240701 AND 20240831
    UNION ALL FROM fact_orders_merge WHERE date_key BETWEEN 20240701 AND 20240831
) GROUP BY ALL
