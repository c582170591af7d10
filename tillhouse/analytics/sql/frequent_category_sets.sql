-- Frequent sets, each with its orders, grow by one category at a time.
-- uses: stg_order_items
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM stg_order_items JOIN raw_products USING (product_id)
    WHERE order_id IS NOT NULL AND product_category_name <> 'unknown'
), total AS (
    SELECT count(DISTINCT order_id) AS baskets FROM members
), contained AS (
    SELECT DISTINCT []::TEXT[] AS categories, order_id FROM members
    UNION ALL
    SELECT list_append(categories, category), order_id FROM contained JOIN members USING (order_id)
    WHERE len(categories) = 0 OR category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= (SELECT greatest(5, 0.005 * baskets) FROM total)
)
SELECT categories, len(categories)::INT AS n_categories, count(*) AS orders,
       count(*) / (SELECT baskets FROM total) AS support
FROM contained WHERE len(categories) > 0 GROUP BY categories
