-- The measures of each seller and address, per month and over all months.
SELECT grouping(order_month) = 1 AS lifetime, seller_id, order_month, seller_city, seller_state,
       min(order_date) AS first_order_date, max(order_date) AS latest_order_date,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, sum(item_count)::BIGINT AS item_count,
       sum(COLUMNS('^(item_revenue|freight_value|customer_value)$'))::DECIMAL(20, 2),
       sum(item_revenue)::DOUBLE / count(item_revenue) AS average_order_value,
       count(*) FILTER (is_delivered = 1) AS delivered_orders,
       count(*) FILTER (is_cancelled = 1) AS cancelled_orders,
       sum(if(is_delivered = 1, is_late, 0))::BIGINT AS late_orders,
       favg(review_score) AS average_review_score,
       count(review_score) AS reviewed_orders,
       count(*) FILTER (review_score <= 2) AS low_review_orders,
       cancelled_orders / order_count AS cancellation_rate,
       if(delivered_orders > 0, late_orders / delivered_orders, NULL) AS late_delivery_rate,
       reviewed_orders / order_count AS review_coverage_rate,
       if(reviewed_orders > 0, low_review_orders / reviewed_orders, NULL) AS low_review_rate
FROM partner_order_performance JOIN dim_sellers USING (seller_id)
GROUP BY seller_id, seller_city, seller_state, ROLLUP (order_month)
