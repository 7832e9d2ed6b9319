WITH trailing_orders AS (
    SELECT today.seller_id, today.order_date, today.order_date - past.order_date < 30 AS near, item_revenue,
           if(is_delivered = 1, ifnull(is_late, 0), NULL)::DOUBLE AS late, (review_score <= 2)::DOUBLE AS low
    FROM (SELECT DISTINCT seller_id, order_date FROM partner_order_performance) AS today
    JOIN partner_order_performance AS past
        ON past.seller_id = today.seller_id AND past.order_date BETWEEN today.order_date - 59 AND today.order_date
)
SELECT seller_id, order_date,
       count(*) FILTER (near) AS orders_30d, (sum(item_revenue) FILTER (near))::DECIMAL(20, 2) AS revenue_30d,
       avg(late) FILTER (near) AS late_rate_30d, avg(low) FILTER (near) AS low_review_rate_30d,
       count(*) AS orders_60d, sum(item_revenue)::DECIMAL(20, 2) AS revenue_60d,
       avg(late) AS late_rate_60d, avg(low) AS low_review_rate_60d
FROM trailing_orders
GROUP BY ALL
