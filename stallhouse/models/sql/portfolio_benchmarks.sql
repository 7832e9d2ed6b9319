SELECT percentile_cont(0.8) WITHIN GROUP (ORDER BY item_revenue::DOUBLE) AS revenue_p80,
       median(order_count::DOUBLE) AS orders_p50,
       percentile_cont(0.75) WITHIN GROUP (ORDER BY cancellation_rate) AS cancellation_rate_p75,
       percentile_cont(0.75) WITHIN GROUP (ORDER BY late_delivery_rate) AS late_delivery_rate_p75,
       percentile_cont(0.25) WITHIN GROUP (ORDER BY average_review_score) AS review_score_p25
FROM seller_measures
WHERE lifetime
