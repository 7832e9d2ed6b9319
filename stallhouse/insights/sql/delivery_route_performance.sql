WITH origins AS (SELECT seller_id, min(seller_state) AS origin FROM dim_sellers GROUP BY ALL)
SELECT ifnull(origin, 'unknown') AS seller_state, ifnull(buyers.customer_state, 'unknown') AS customer_state,
       count(*) AS delivered_orders, count(*) FILTER (is_late = 1) AS late_orders,
       late_orders / delivered_orders AS late_delivery_rate,
       quantile_cont(delivery_days, 0.5) AS median_days, quantile_cont(delivery_days, 0.9) AS p90_days,
       sum(freight_value)::DOUBLE / count(freight_value) AS average_freight, favg(review_score) AS average_review_score
FROM partner_order_performance LEFT JOIN origins USING (seller_id) LEFT JOIN buyers USING (customer_id)
WHERE is_delivered = 1
GROUP BY 1, 2
