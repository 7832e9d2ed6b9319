WITH shipped AS (
    SELECT seller_id, is_late, epoch_us(order_delivered_carrier_at) - epoch_us(min(shipping_limit_at)) AS overrun
    FROM stg_order_items JOIN current_orders USING (order_id)
    GROUP BY seller_id, order_id, is_late, order_delivered_carrier_at
)
SELECT seller_id, count(*) AS shipments, count(*) FILTER (overrun > 0) AS missed_shipments,
       missed_shipments / shipments AS missed_rate,
       sum(overrun) FILTER (overrun > 0) / (missed_shipments * 3.6e9) AS average_hours_over,
       count(*) FILTER (is_late = 1 AND overrun > 0) AS late_after_miss,
       count(*) FILTER (is_late = 1 AND overrun <= 0) AS late_without_miss
FROM shipped
WHERE seller_id IS NOT NULL AND overrun IS NOT NULL
GROUP BY seller_id
