-- For each foreign key, how often each non-null value without a parent occurs.
SELECT * FROM (
    SELECT 'fact_order_items', 'product_id', histogram(product_id)
        FROM fact_order_items ANTI JOIN dim_products USING (product_id)
    UNION ALL SELECT 'fact_order_items', 'order_date', histogram(order_date::VARCHAR)
        FROM fact_order_items ANTI JOIN dim_date ON date_day = order_date
    UNION ALL SELECT 'fact_order_items', 'customer_id', histogram(customer_id)
        FROM fact_order_items ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fact_payments', 'customer_id', histogram(customer_id)
        FROM fact_payments ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fact_reviews', 'customer_id', histogram(customer_id)
        FROM fact_reviews ANTI JOIN dim_customers USING (customer_id)
    UNION ALL SELECT 'fact_order_items', 'seller_id', histogram(seller_id)
        FROM fact_order_items ANTI JOIN dim_sellers USING (seller_id)
    UNION ALL SELECT 'partner_order_performance', 'seller_id', histogram(seller_id)
        FROM partner_order_performance ANTI JOIN dim_sellers USING (seller_id)
    UNION ALL SELECT 'partner_monthly_performance', 'seller_id', histogram(seller_id)
        FROM partner_monthly_performance ANTI JOIN dim_sellers USING (seller_id)
    UNION ALL SELECT 'partner_scorecard', 'seller_id', histogram(seller_id)
        FROM partner_scorecard ANTI JOIN dim_sellers USING (seller_id)
) AS keys(model, column_name, counts)
