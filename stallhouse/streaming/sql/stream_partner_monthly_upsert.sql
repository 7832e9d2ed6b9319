SELECT seller_id, date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_id) AS order_count,
       count(*) AS item_count, sum(price)::DECIMAL(20, 2) AS item_revenue,
       sum(freight_value)::DECIMAL(20, 2) AS freight_value
FROM fact_order_items
WHERE seller_id IS NOT NULL
GROUP BY ALL
