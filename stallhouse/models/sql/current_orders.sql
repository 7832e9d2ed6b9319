-- The most advanced row of each order.
SELECT DISTINCT ON (order_id) *
FROM order_outcomes
ORDER BY order_delivered_customer_at DESC NULLS LAST, order_delivered_carrier_at DESC NULLS LAST,
         order_approved_at DESC NULLS LAST, order_purchase_at DESC NULLS LAST,
         order_estimated_delivery_at DESC NULLS LAST, order_status DESC NULLS LAST, customer_id DESC NULLS LAST
