-- uses: stg_orders, stg_order_items, past_addresses
SELECT order_id, order_item_id, o.customer_id, purchased_at, price,
       held.version, held.zip_code_prefix, held.city, held.state, latest.state AS current_state
FROM stg_order_items JOIN stg_orders AS o USING (order_id)
LEFT JOIN past_addresses AS held ON held.customer_id = o.customer_id
    AND purchased_at >= ifnull(held.valid_from, '-infinity') AND purchased_at < ifnull(held.valid_to, 'infinity')
LEFT JOIN past_addresses AS latest ON latest.customer_id = o.customer_id AND latest.is_current
