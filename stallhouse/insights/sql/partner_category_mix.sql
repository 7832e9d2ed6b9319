WITH mix AS (
    SELECT seller_id, category, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (is_late = 1) AS late_orders,
           ifnull(sum(price), 0)::DECIMAL(20, 2) AS item_revenue
    FROM item_details
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, item_revenue::DOUBLE / nullif(sum(item_revenue) OVER (PARTITION BY seller_id), 0)::DOUBLE AS share_of_seller,
       item_revenue::DOUBLE / nullif(sum(item_revenue) OVER (PARTITION BY category), 0)::DOUBLE AS share_of_category,
       row_number() OVER (PARTITION BY seller_id ORDER BY item_revenue DESC, category) AS rank_in_seller,
       row_number() OVER (PARTITION BY category ORDER BY item_revenue DESC, seller_id) AS rank_in_category
FROM mix
