-- Gaps to the benchmarks are compared with a tolerance, so that floating-point noise does not break a tie.
WITH gaps AS (
    SELECT * EXCLUDE (lifetime, order_month),
           greatest(cancellation_rate - (SELECT cancellation_rate_p75 FROM portfolio_benchmarks),
                    late_delivery_rate - (SELECT late_delivery_rate_p75 FROM portfolio_benchmarks),
                    (SELECT review_score_p25 FROM portfolio_benchmarks) - average_review_score) AS service_gap,
           item_revenue - (SELECT revenue_p80 FROM portfolio_benchmarks) AS revenue_gap,
           order_count - (SELECT orders_p50 FROM portfolio_benchmarks) AS volume_gap
    FROM seller_measures
    WHERE lifetime
)
SELECT * EXCLUDE (service_gap, revenue_gap, volume_gap),
       CASE WHEN order_count >= 5 AND service_gap > 1e-12 THEN 'At risk'
            WHEN revenue_gap > -1e-6 THEN 'Strategic'
            WHEN volume_gap >= 0 AND average_review_score > 4 - 1e-12 THEN 'Growth opportunity'
            ELSE 'Monitor' END AS partner_segment
FROM gaps
