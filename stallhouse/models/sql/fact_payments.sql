SELECT order_id || '-' || payment_sequential AS payment_key, order_id, customer_id, order_date, COLUMNS('^payment_')
FROM stg_payments JOIN order_outcomes USING (order_id)
