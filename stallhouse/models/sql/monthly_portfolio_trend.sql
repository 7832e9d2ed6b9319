WITH figures AS (
    SELECT order_month, count(*) AS partner_orders, sum(item_revenue)::DECIMAL(20, 2) AS item_revenue,
           100 * sum(is_cancelled) / count(*) AS cancellation_percentage,
           100 * sum(if(is_delivered = 1, is_late, 0)) / nullif(sum(is_delivered), 0) AS late_delivery_percentage,
           favg(review_score) AS weighted_average_review_score
    FROM partner_order_performance JOIN dim_sellers USING (seller_id)
    GROUP BY ALL
)
SELECT order_month, partner_orders, item_revenue, round(COLUMNS('_(percentage|score)$')::DECIMAL(30, 10), 2)::DOUBLE
FROM figures
ORDER BY order_month NULLS LAST
