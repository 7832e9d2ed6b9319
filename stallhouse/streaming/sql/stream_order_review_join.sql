SELECT DISTINCT order_id, review_id, review_score, order_estimated_delivery_date AS estimated_at,
       order_delivered_customer_date AS delivered_at, review_answer_timestamp AS answered_at
FROM raw_orders JOIN raw_reviews USING (order_id)
WHERE order_status = 'delivered' AND delivered_at > estimated_at AND review_id IS NOT NULL AND review_score <= 2
  AND answered_at >= estimated_at AND answered_at <= delivered_at + INTERVAL 30 DAY
