SELECT seller_id || '-' || order_month AS partner_month_key, * EXCLUDE (lifetime, first_order_date, latest_order_date),
       lag(item_revenue) OVER in_time_order AS previous_month_revenue,
       (item_revenue - previous_month_revenue)::DOUBLE / nullif(previous_month_revenue, 0)::DOUBLE
           AS revenue_growth_rate
FROM seller_measures
WHERE NOT lifetime
WINDOW in_time_order AS (PARTITION BY seller_id ORDER BY order_month, seller_city, seller_state)
