SELECT *, if(abs(source_revenue - partner_revenue) > 0.01, 'fail', 'pass') AS status
FROM (SELECT (SELECT sum(price) FROM fact_order_items)::DECIMAL(20, 2) AS source_revenue,
             (SELECT sum(item_revenue) FROM partner_order_performance)::DECIMAL(20, 2) AS partner_revenue)
