-- A full build over the reloaded tables and the sellers as first loaded.
WITH raw_orders AS (FROM reloaded_orders), raw_order_items AS (FROM reloaded_order_items),
     raw_reviews AS (FROM reloaded_reviews), raw_sellers AS (FROM first_sellers)
SELECT seller_id, order_month, seller_city, seller_state, order_count, customer_count, item_revenue, cancellation_rate,
       late_delivery_rate, average_review_score, previous_month_revenue, revenue_growth_rate
FROM ({partner_monthly_performance})
