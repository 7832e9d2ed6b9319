WITH figures AS (
    SELECT partner_segment, count(*) AS partners, sum(item_revenue)::DECIMAL(20, 2) AS revenue,
           100 * revenue::DOUBLE / (SELECT nullif(sum(item_revenue), 0)::DOUBLE FROM partner_scorecard)
               AS revenue_share_percentage,
           100 * favg(late_delivery_rate) AS average_late_delivery_percentage,
           favg(average_review_score) AS average_review_score
    FROM partner_scorecard
    GROUP BY partner_segment
)
SELECT partner_segment, partners, revenue AS item_revenue,
       round(COLUMNS('_(percentage|score)$')::DECIMAL(30, 10), 2)::DOUBLE
FROM figures
ORDER BY revenue DESC NULLS LAST
