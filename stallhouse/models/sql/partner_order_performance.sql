WITH sales AS (
    SELECT seller_id, order_id, customer_id, min(order_date) AS order_date, count(*) AS item_count,
           sum(price)::DECIMAL(20, 2) AS item_revenue, sum(freight_value)::DECIMAL(20, 2) AS freight_value,
           sum(price + freight_value)::DECIMAL(20, 2) AS customer_value,
           max(COLUMNS('^(order_status|is_.*|delivery_days)$'))
    FROM fact_order_items
    GROUP BY ALL
)
SELECT seller_id || '-' || order_id AS partner_order_key, seller_id, order_id, customer_id, order_date,
       date_trunc('month', order_date)::DATE AS order_month, order_status, item_count, item_revenue, freight_value,
       customer_value, is_delivered, is_cancelled, is_late, delivery_days, review_score,
       ifnull(review_score <= 2, false)::INTEGER AS is_low_review
FROM sales LEFT JOIN reviews_by_order USING (order_id)
