SELECT grouping(order_month, category, customer_state)::INTEGER AS level, order_month, category, customer_state,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count, count(DISTINCT seller_id) AS seller_count,
       sum(price)::DECIMAL(20, 2) AS item_revenue, sum(freight_value)::DECIMAL(20, 2) AS freight_value
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM item_details)
GROUP BY CUBE (order_month, category, customer_state)
HAVING count(*) > 0
