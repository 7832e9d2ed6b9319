-- For each key column, how often each non-null value occurs.
SELECT * FROM (
    SELECT 'stg_orders', 'order_id', histogram(order_id) FROM stg_orders
    UNION ALL SELECT 'stg_reviews', 'review_key', histogram(review_key) FROM stg_reviews
    UNION ALL SELECT 'stg_customers', 'customer_id', histogram(customer_id) FROM stg_customers
    UNION ALL SELECT 'stg_sellers', 'seller_id', histogram(seller_id) FROM stg_sellers
    UNION ALL SELECT 'stg_products', 'product_id', histogram(product_id) FROM stg_products
    UNION ALL SELECT 'stg_category_translation', 'product_category_name', histogram(product_category_name)
        FROM stg_category_translation
    UNION ALL SELECT 'dim_customers', 'customer_id', histogram(customer_id) FROM dim_customers
    UNION ALL SELECT 'dim_sellers', 'seller_id', histogram(seller_id) FROM dim_sellers
    UNION ALL SELECT 'dim_products', 'product_id', histogram(product_id) FROM dim_products
    UNION ALL SELECT 'dim_date', 'date_day', histogram(date_day::VARCHAR) FROM dim_date
    UNION ALL SELECT 'fact_order_items', 'order_item_key', histogram(order_item_key) FROM fact_order_items
    UNION ALL SELECT 'fact_payments', 'payment_key', histogram(payment_key) FROM fact_payments
    UNION ALL SELECT 'fact_reviews', 'review_key', histogram(review_key) FROM fact_reviews
    UNION ALL SELECT 'partner_order_performance', 'partner_order_key', histogram(partner_order_key)
        FROM partner_order_performance
    UNION ALL SELECT 'partner_monthly_performance', 'partner_month_key', histogram(partner_month_key)
        FROM partner_monthly_performance
    UNION ALL SELECT 'partner_scorecard', 'seller_id', histogram(seller_id) FROM partner_scorecard
) AS keys(model, column_name, counts)
