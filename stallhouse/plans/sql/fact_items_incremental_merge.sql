-- A full build over the reloaded tables.
WITH raw_orders AS (FROM reloaded_orders), raw_order_items AS (FROM reloaded_order_items)
SELECT * EXCLUDE (order_item_id, order_purchase_at, order_delivered_customer_at, order_estimated_delivery_at)
FROM ({fact_order_items})
