WITH dated AS (
    SELECT * FROM partner_order_performance WHERE seller_id IS NOT NULL AND order_month IS NOT NULL
), replayed AS (
    SELECT seller_id, as_of_month, count(*) AS order_count, sum(item_revenue)::DECIMAL(20, 2) AS item_revenue,
           sum(is_cancelled) / count(*) AS cancelled,
           sum(if(is_delivered = 1, is_late, 0)) / nullif(sum(is_delivered), 0) AS late, favg(review_score) AS score
    FROM dated JOIN (SELECT DISTINCT order_month AS as_of_month FROM dated) ON order_month <= as_of_month
    GROUP BY ALL
), labelled AS (
    SELECT seller_id, as_of_month, order_count, item_revenue,
           CASE WHEN order_count >= 5 AND greatest(cancelled - quantile_cont(cancelled, 0.75) OVER month_end,
                                                   late - quantile_cont(late, 0.75) OVER month_end,
                                                   quantile_cont(score, 0.25) OVER month_end - score) > 1e-12
                                                       THEN 'At risk'
                WHEN item_revenue > quantile_cont(item_revenue::DOUBLE, 0.8) OVER month_end - 1e-6 THEN 'Strategic'
                WHEN order_count >= median(order_count) OVER month_end AND score > 4 - 1e-12 THEN 'Growth opportunity'
                ELSE 'Monitor' END AS partner_segment
    FROM replayed
    WINDOW month_end AS (PARTITION BY as_of_month)
)
SELECT *, lag(partner_segment) OVER (PARTITION BY seller_id ORDER BY as_of_month) AS previous_segment FROM labelled
