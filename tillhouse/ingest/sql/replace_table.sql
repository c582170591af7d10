-- uses: parsed_records
SELECT texts['product_id'] AS product_id, texts['product_category_name'] AS product_category_name,
       numbers['product_name_lenght'] AS product_name_lenght,
       numbers['product_description_lenght'] AS product_description_lenght,
       numbers['product_photos_qty'] AS product_photos_qty, numbers['product_weight_g'] AS product_weight_g,
       numbers['product_length_cm'] AS product_length_cm, numbers['product_height_cm'] AS product_height_cm,
       numbers['product_width_cm'] AS product_width_cm
FROM parsed_records
WHERE table_name = 'products'
  AND export_date = (SELECT max(export_date) FROM export_records WHERE table_name = 'products')
