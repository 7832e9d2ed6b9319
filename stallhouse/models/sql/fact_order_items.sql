SELECT order_id || '-' || order_item_id AS order_item_key, order_id, order_item_id, product_id, seller_id, customer_id,
       order_date, order_purchase_at, order_status, order_delivered_customer_at, order_estimated_delivery_at,
       is_delivered, is_cancelled, is_late, delivery_days, price, freight_value
FROM stg_order_items JOIN order_outcomes USING (order_id)
