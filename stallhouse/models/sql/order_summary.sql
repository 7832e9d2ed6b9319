WITH sold AS (
    SELECT order_id, count(*) AS units, count(DISTINCT seller_id) AS sellers, sum(price) AS price,
           sum(freight_value) AS freight
    FROM stg_order_items GROUP BY ALL
), paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS amount FROM stg_payments GROUP BY ALL
), scored AS (
    SELECT order_id, avg(review_score::DOUBLE) AS review_score FROM stg_reviews GROUP BY ALL
)
SELECT order_id, customer_id, customer_unique_id, customer_state, order_status, order_purchase_at, order_approved_at,
       order_delivered_carrier_at, order_delivered_customer_at, order_estimated_delivery_at,
       is_cancelled, is_late, delivery_days,
       ifnull(units, 0) AS item_count, ifnull(sellers, 0) AS seller_count,
       ifnull(price, 0)::DECIMAL(20, 2) AS item_revenue, ifnull(freight, 0)::DECIMAL(20, 2) AS freight_value,
       ifnull(payments, 0) AS payment_count, ifnull(amount, 0)::DECIMAL(20, 2) AS payment_value, review_score
FROM current_orders
LEFT JOIN buyers USING (customer_id)
LEFT JOIN sold USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN scored USING (order_id)
