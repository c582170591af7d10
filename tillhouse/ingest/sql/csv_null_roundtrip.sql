-- uses: missing_marks
SELECT *
FROM (SELECT if(list_contains((SELECT list(mark) FROM missing_marks), COLUMNS(*)::TEXT), NULL, COLUMNS(*))
      FROM raw_orders)
LEFT JOIN (SELECT if(list_contains((SELECT list(mark) FROM missing_marks), COLUMNS(*)::TEXT), NULL, COLUMNS(*))
           FROM raw_customers) USING (customer_id)
