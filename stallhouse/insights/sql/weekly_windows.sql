-- Every seller's measures over the 91 days before each Monday, and how many benchmarks they breach.
WITH measured AS (
    SELECT date_day AS queue_date, seller_id, count(*) AS order_count,
           sum(item_revenue)::DECIMAL(20, 2) AS item_revenue,
           sum(is_cancelled) / count(*) AS cancellation_rate,
           sum(if(is_delivered = 1, is_late, 0)) / nullif(sum(is_delivered), 0) AS late_delivery_rate,
           favg(review_score) AS average_review_score
    FROM dim_date JOIN partner_order_performance ON order_date >= date_day - 91 AND order_date < date_day
    WHERE isodow(date_day) = 1 AND seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(cancellation_rate > quantile_cont(cancellation_rate, 0.75) OVER monday + 1e-12, 1, 0)
        + if(late_delivery_rate > quantile_cont(late_delivery_rate, 0.75) OVER monday + 1e-12, 1, 0)
        + if(average_review_score < quantile_cont(average_review_score, 0.25) OVER monday - 1e-12, 1, 0) AS breach_count
FROM measured
WINDOW monday AS (PARTITION BY queue_date)
