SELECT ifnull(['On time', 'Late'][is_late + 1], 'Unknown') AS delivery_status, count(*) AS partner_orders,
       round(favg(review_score)::DECIMAL(30, 10), 2)::DOUBLE AS average_review_score,
       round((100 * sum(is_low_review) / count(*))::DECIMAL(30, 10), 2)::DOUBLE AS low_review_percentage
FROM partner_order_performance
WHERE is_delivered = 1
GROUP BY ALL
ORDER BY ALL
