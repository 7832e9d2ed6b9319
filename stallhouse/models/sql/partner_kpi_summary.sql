SELECT count(DISTINCT seller_id) AS partner_count, count(*) AS partner_order_count,
       count(DISTINCT customer_id) AS customer_count, sum(item_count)::BIGINT AS item_count,
       sum(COLUMNS('^(item_revenue|freight_value)$'))::DECIMAL(20, 2),
       sum(item_revenue)::DOUBLE / count(item_revenue) AS average_order_value,
       sum(is_cancelled) / count(*) AS cancellation_rate,
       sum(if(is_delivered = 1, is_late, 0)) / nullif(sum(is_delivered), 0) AS late_delivery_rate,
       favg(review_score) AS average_review_score,
       count(review_score) / nullif(count(*), 0) AS review_coverage_rate,
       (SELECT sum((partner_segment = 'Strategic')::INTEGER)::BIGINT FROM partner_scorecard) AS strategic_partner_count,
       (SELECT sum((partner_segment = 'At risk')::INTEGER)::BIGINT FROM partner_scorecard) AS at_risk_partner_count
FROM partner_order_performance
