WITH totals(model, row_count, amount) AS (
    SELECT 'stg_order_items', count(*), sum(price) FROM stg_order_items
    UNION ALL SELECT 'stg_orders', count(*), NULL FROM stg_orders
    UNION ALL SELECT 'stg_payments', count(*), sum(payment_value) FROM stg_payments
    UNION ALL SELECT 'stg_reviews', count(*), NULL FROM stg_reviews
    UNION ALL SELECT 'stg_customers', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_sellers', count(*), NULL FROM stg_sellers
    UNION ALL SELECT 'stg_products', count(*), NULL FROM stg_products
    UNION ALL SELECT 'stg_category_translation', count(*), NULL FROM stg_category_translation
    UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'dim_sellers', count(*), NULL FROM dim_sellers
    UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'fact_order_items', count(*), sum(price) FROM fact_order_items
    UNION ALL SELECT 'fact_payments', count(*), sum(payment_value) FROM fact_payments
    UNION ALL SELECT 'fact_reviews', count(*), NULL FROM fact_reviews
    UNION ALL SELECT 'partner_order_performance', count(*), sum(item_revenue) FROM partner_order_performance
    UNION ALL SELECT 'partner_monthly_performance', count(*), sum(item_revenue) FROM partner_monthly_performance
    UNION ALL SELECT 'partner_scorecard', count(*), sum(item_revenue) FROM partner_scorecard
    UNION ALL SELECT 'partner_kpi_summary', count(*), sum(item_revenue) FROM partner_kpi_summary
)
SELECT model, CASE split_part(model, '_', 1) WHEN 'stg' THEN 'staging' WHEN 'partner'
THEN 'analytics' ELSE 'marts' END AS layer,
       if(layer = 'staging', 'view', 'table') AS materialization, row_count, amount::DECIMAL(20, 2) AS amount
FROM totals
