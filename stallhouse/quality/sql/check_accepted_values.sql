SELECT 'partner_scorecard' AS model, 'partner_segment' AS column_name, partner_segment AS found_value,
       count(*) AS occurrences
FROM partner_scorecard
WHERE partner_segment NOT IN ('At risk', 'Strategic', 'Growth opportunity', 'Monitor')
GROUP BY partner_segment
UNION ALL
SELECT 'stg_orders', 'order_status', order_status, count(*)
FROM stg_orders
WHERE order_status NOT IN ('created', 'approved', 'processing', 'invoiced', 'shipped', 'delivered', 'canceled',
    'unavailable')
GROUP BY order_status
