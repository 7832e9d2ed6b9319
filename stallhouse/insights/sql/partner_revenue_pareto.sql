SELECT revenue_rank, seller_id, item_revenue, (10 * (revenue_rank - 1) // count(*) OVER () + 1)::INTEGER AS decile,
       (sum(ifnull(item_revenue, 0)) OVER (ORDER BY revenue_rank))::DECIMAL(20, 2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(item_revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT *, row_number() OVER (ORDER BY item_revenue DESC NULLS LAST, seller_id) AS revenue_rank
    FROM partner_scorecard)
