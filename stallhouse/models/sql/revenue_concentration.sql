WITH top_tenth AS (
    SELECT item_revenue FROM partner_scorecard
    ORDER BY item_revenue DESC NULLS LAST
    LIMIT (SELECT (count(*) + 9) // 10 FROM partner_scorecard)
)
SELECT round((100 * sum(item_revenue)::DOUBLE
              / (SELECT nullif(sum(item_revenue), 0)::DOUBLE FROM partner_scorecard))::DECIMAL(30, 10), 2)::DOUBLE
           AS top_10_percent_partner_revenue_share
FROM top_tenth
