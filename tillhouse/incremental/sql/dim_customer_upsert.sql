-- uses: dim_customer, staged_customer_updates
SELECT *, NULL::BIGINT AS update_id FROM dim_customer ANTI JOIN customer_updates USING (customer_id)
UNION ALL BY NAME
SELECT md5(customer_id) AS customer_key, * EXCLUDE (changed_at) FROM staged_customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
