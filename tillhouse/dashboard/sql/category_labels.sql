-- uses: categorized_sales
SELECT category,
       coalesce(list_aggregate(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(replace(category, '_', ' '), '\pL+|\PL+')],
           'string_agg', ''), '') AS label
FROM (SELECT DISTINCT category FROM categorized_sales)
