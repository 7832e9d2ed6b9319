WITH breaches(rule, order_status, order_id) AS (
    SELECT 'no_purchase_time', order_status, order_id FROM stg_orders WHERE order_purchase_at IS NULL
    UNION ALL SELECT 'approved_before_purchase', order_status, order_id
        FROM stg_orders WHERE order_approved_at < order_purchase_at
    UNION ALL SELECT 'carrier_before_approval', order_status, order_id
        FROM stg_orders WHERE order_delivered_carrier_at < order_approved_at
    UNION ALL SELECT 'delivered_before_carrier', order_status, order_id
        FROM stg_orders WHERE order_delivered_customer_at < order_delivered_carrier_at
    UNION ALL SELECT 'delivered_without_time', order_status, order_id
        FROM stg_orders WHERE order_status = 'delivered' AND order_delivered_customer_at IS NULL
    UNION ALL SELECT 'review_before_order', order_status, order_id
        FROM stg_reviews JOIN stg_orders USING (order_id) WHERE review_creation_at < order_purchase_date::TIMESTAMP
)
SELECT rule, order_status, count(*) AS row_count, count(DISTINCT order_id) AS order_count FROM breaches GROUP BY ALL
