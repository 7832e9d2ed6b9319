SELECT order_item_key, order_id, product_id, seller_id, customer_id, order_date, is_delivered, is_cancelled, is_late,
       delivery_days, price, freight_value,
       (SELECT ifnull(min(product_category_name_english), 'unknown') FROM dim_products
           WHERE product_id = item.product_id)
           AS category,
       (SELECT min(product_weight_g) FROM dim_products WHERE product_id = item.product_id) AS product_weight_g,
       ifnull((SELECT min(seller_state) FROM dim_sellers WHERE seller_id = item.seller_id), 'unknown') AS seller_state,
       ifnull(customer_state, 'unknown') AS customer_state, customer_unique_id
FROM fact_order_items AS item LEFT JOIN buyers USING (customer_id)
