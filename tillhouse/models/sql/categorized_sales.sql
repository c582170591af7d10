-- Sales joined back to the product dimension as well.
-- uses: sales
SELECT s.*, ifnull(p.product_category_name, 'unknown') AS category
FROM sales s
LEFT JOIN raw_products p ON p.product_id = s.product_id
