SELECT product_id, ifnull(product_category_name, 'unknown') AS category_name,
       COLUMNS('(.*)_lenght') AS "\1_length", COLUMNS('product_(photos_qty|weight_g|.*_cm)') AS "\1"
FROM raw_products
