WITH queued AS (SELECT * FROM weekly_windows WHERE order_count >= 5 AND breach_count > 0)
SELECT queue_date, seller_id,
       row_number() OVER (PARTITION BY queue_date ORDER BY breach_count DESC, item_revenue DESC NULLS LAST, seller_id)
           AS priority,
       NOT EXISTS (SELECT 1 FROM queued WHERE seller_id = entry.seller_id AND queue_date = entry.queue_date - 7)
           AS is_new,
       breach_count, order_count, item_revenue, cancellation_rate, late_delivery_rate, average_review_score
FROM queued AS entry
