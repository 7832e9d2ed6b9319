SELECT *, count(*) OVER (PARTITION BY order_id) AS rows_seen
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
             order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST, order_status DESC NULLS LAST,
             customer_id DESC NULLS LAST) = 1
