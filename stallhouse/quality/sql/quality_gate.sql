WITH counted(model, check_type, column_name, failures) AS (
    SELECT model, 'not_null', column_name, failures FROM check_not_null
    UNION ALL
    SELECT model, 'unique', column_name, len([n FOR n IN map_values(counts) IF n > 1]) FROM key_histograms
    UNION ALL
    SELECT model, 'relationships', column_name, list_sum(map_values(counts)) FROM orphan_histograms
    UNION ALL
    SELECT 'partner_scorecard', 'accepted_values', 'partner_segment', count(*)
    FROM check_accepted_values WHERE model = 'partner_scorecard'
    UNION ALL
    SELECT 'fact_payments', 'non_negative', 'payment_value', count(*) FROM check_no_negative_payments
    UNION ALL
    SELECT 'fact_reviews', 'review_before_order', 'review_creation_at', if(status = 'fail', 1, 0)
    FROM check_review_before_order
    UNION ALL
    SELECT 'partner_monthly_performance', 'rates_in_range', 'rates', count(*)
    FROM partner_monthly_performance
    WHERE least(cancellation_rate, late_delivery_rate, review_coverage_rate, low_review_rate) < 0
       OR greatest(cancellation_rate, late_delivery_rate, review_coverage_rate, low_review_rate) > 1
    UNION ALL
    SELECT 'partner_order_performance', 'revenue_reconciles', 'item_revenue', if(status = 'fail', 1, 0)
    FROM check_revenue_reconciles
)
SELECT * REPLACE (ifnull(failures, 0)::BIGINT AS failures), if(failures > 0, 'fail', 'pass') AS status FROM counted
