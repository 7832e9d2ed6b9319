-- The month that each order's rows land in.
SELECT order_id, max(strftime(order_purchase_timestamp, '%Y-%m')) AS partition_month
FROM raw_orders
WHERE order_id <> '' AND order_purchase_timestamp IS NOT NULL
GROUP BY order_id
