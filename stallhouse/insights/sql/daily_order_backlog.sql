WITH live AS (
    SELECT order_purchase_date AS placed, ifnull(order_delivered_customer_at::DATE, DATE 'infinity') AS delivered,
           order_estimated_delivery_at::DATE AS promised
    FROM current_orders
    WHERE is_cancelled = 0
      AND (order_delivered_customer_at >= order_purchase_at OR order_delivered_customer_at IS NULL AND is_delivered = 0)
)
SELECT date_day, count(*) FILTER (placed = date_day) AS placed_orders,
       count(*) FILTER (delivered = date_day) AS delivered_orders,
       count(*) FILTER (delivered > date_day) AS open_orders,
       count(*) FILTER (delivered > date_day AND promised <= date_day) AS overdue_orders
FROM dim_date LEFT JOIN live ON date_day BETWEEN placed AND delivered
GROUP BY date_day
