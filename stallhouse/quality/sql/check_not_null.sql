WITH counted(model, row_count, names, filled) AS (
    SELECT 'stg_orders', count(*), ['order_id', 'customer_id'],
        [count(order_id), count(customer_id)] FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', count(*), ['order_id', 'product_id', 'seller_id', 'price'],
        [count(order_id), count(product_id), count(seller_id), count(price)] FROM stg_order_items
    UNION ALL
    SELECT 'stg_payments', count(*), ['order_id', 'payment_value'],
        [count(order_id), count(payment_value)] FROM stg_payments
    UNION ALL
    SELECT 'stg_reviews', count(*), ['review_key', 'review_id', 'order_id'],
        [count(review_key), count(review_id), count(order_id)] FROM stg_reviews
    UNION ALL
    SELECT 'stg_customers', count(*), ['customer_id'], [count(customer_id)] FROM stg_customers
    UNION ALL
    SELECT 'stg_sellers', count(*), ['seller_id'], [count(seller_id)] FROM stg_sellers
    UNION ALL
    SELECT 'stg_products', count(*), ['product_id'], [count(product_id)] FROM stg_products
    UNION ALL
    SELECT 'dim_customers', count(*), ['customer_id'], [count(customer_id)] FROM dim_customers
    UNION ALL
    SELECT 'dim_sellers', count(*), ['seller_id'], [count(seller_id)] FROM dim_sellers
    UNION ALL
    SELECT 'dim_products', count(*), ['product_id'], [count(product_id)] FROM dim_products
    UNION ALL
    SELECT 'dim_date', count(*), ['date_day'], [count(date_day)] FROM dim_date
    UNION ALL
    SELECT 'fact_order_items', count(*), ['order_item_key', 'product_id', 'seller_id', 'customer_id', 'order_date'],
        [count(order_item_key), count(product_id), count(seller_id), count(customer_id), count(order_date)]
            FROM fact_order_items
    UNION ALL
    SELECT 'fact_payments', count(*), ['payment_key', 'customer_id', 'payment_value'],
        [count(payment_key), count(customer_id), count(payment_value)] FROM fact_payments
    UNION ALL
    SELECT 'fact_reviews', count(*), ['review_key', 'review_id', 'customer_id', 'review_score'],
        [count(review_key), count(review_id), count(customer_id), count(review_score)] FROM fact_reviews
    UNION ALL
    SELECT 'partner_order_performance', count(*), ['partner_order_key', 'seller_id', 'order_id', 'item_revenue'],
        [count(partner_order_key), count(seller_id), count(order_id), count(item_revenue)]
            FROM partner_order_performance
    UNION ALL
    SELECT 'partner_monthly_performance', count(*),
           ['partner_month_key', 'seller_id', 'order_month', 'item_revenue', 'order_count'],
        [count(partner_month_key), count(seller_id), count(order_month), count(item_revenue), count(order_count)]
            FROM partner_monthly_performance
    UNION ALL
    SELECT 'partner_scorecard', count(*), ['seller_id', 'partner_segment'],
        [count(seller_id), count(partner_segment)] FROM partner_scorecard
    UNION ALL
    SELECT 'partner_kpi_summary', count(*), ['partner_count', 'partner_order_count', 'item_revenue'],
        [count(partner_count), count(partner_order_count), count(item_revenue)] FROM partner_kpi_summary
)
SELECT model, unnest(names) AS column_name, row_count, row_count - unnest(filled) AS failures FROM counted
