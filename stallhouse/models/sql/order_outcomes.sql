-- Every order row with what became of it.
SELECT *, order_purchase_date AS order_date,
       ifnull(order_status = 'delivered', false)::INTEGER AS is_delivered,
       ifnull(order_status IN ('canceled', 'unavailable'), false)::INTEGER AS is_cancelled,
       if(is_delivered = 1, order_delivered_customer_at > order_estimated_delivery_at, NULL)::INTEGER AS is_late,
       if(is_delivered = 1, order_delivered_customer_at::DATE - order_purchase_date, NULL) AS delivery_days
FROM stg_orders
