WITH service AS (
    SELECT seller_id, (DATE '2018-10-31' - order_date) // 60 AS periods_back, count(*) AS n,
           sum(if(is_delivered = 1, is_late, 0)) / nullif(sum(is_delivered), 0) AS late, favg(review_score) AS score
    FROM partner_order_performance
    WHERE order_date < DATE '2018-11-01'
    GROUP BY ALL
)
SELECT card.seller_id, seller_city, seller_state, partner_segment, item_revenue,
       item_revenue::DOUBLE / (SELECT nullif(sum(item_revenue), 0)::DOUBLE FROM partner_scorecard) AS revenue_share,
       ifnull(old.n, 0) AS prior_orders, ifnull(new.n, 0) AS recent_orders,
       old.late AS prior_late_rate, new.late AS recent_late_rate,
       old.score AS prior_review_score, new.score AS recent_review_score,
       ifnull(old.n >= 5 AND new.n >= 5 AND (new.late > old.late OR new.score < old.score - 1e-12), false)
           AS deteriorating
FROM partner_scorecard AS card
LEFT JOIN service AS new ON new.seller_id = card.seller_id AND new.periods_back = 0
LEFT JOIN service AS old ON old.seller_id = card.seller_id AND old.periods_back = 1
WHERE item_revenue > (SELECT revenue_p80 - 1e-6 FROM portfolio_benchmarks)
