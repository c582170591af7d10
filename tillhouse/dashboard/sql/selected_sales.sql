-- Sales once per saved selection that they belong to, both with and without the category join.
-- uses: saved_selections, sales, categorized_sales
SELECT selection, s.*
FROM (FROM sales UNION ALL BY NAME FROM categorized_sales) s
JOIN saved_selections
  ON full_date BETWEEN first_date AND last_date AND (states = [] OR list_contains(states, state))
