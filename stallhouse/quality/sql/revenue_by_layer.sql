-- What is multiplied follows here from the balance: own revenue, less the parent's, plus what was dropped.
WITH layers(model, parent, units, revenue, dropped) AS (
    SELECT 'raw_order_items', 'raw_order_items', count(*), sum(price), 0 FROM raw_order_items
    UNION ALL
    SELECT 'stg_order_items', 'raw_order_items', count(*), sum(price),
           (SELECT sum(price) FROM raw_order_items WHERE order_id IS NULL OR product_id IS NULL)
    FROM stg_order_items
    UNION ALL
    SELECT 'fact_order_items', 'stg_order_items', count(*), sum(price),
           (SELECT sum(price) FROM stg_order_items ANTI JOIN stg_orders USING (order_id))
    FROM fact_order_items
    UNION ALL
    SELECT 'partner_order_performance', 'fact_order_items', sum(item_count), sum(item_revenue), 0
    FROM partner_order_performance
    UNION ALL
    SELECT 'partner_monthly_performance', 'partner_order_performance', sum(item_count), sum(item_revenue),
           (SELECT sum(item_revenue) FROM partner_order_performance ANTI JOIN dim_sellers USING (seller_id))
    FROM partner_monthly_performance
    UNION ALL
    SELECT 'partner_scorecard', 'partner_order_performance', sum(item_count), sum(item_revenue),
           (SELECT sum(item_revenue) FROM partner_order_performance ANTI JOIN dim_sellers USING (seller_id))
    FROM partner_scorecard
    UNION ALL
    SELECT 'partner_kpi_summary', 'partner_order_performance', item_count, item_revenue, 0 FROM partner_kpi_summary
), zeroed AS (
    SELECT model, parent, ifnull(COLUMNS('units|revenue|dropped'), 0) FROM layers
)
SELECT own.model, own.units::BIGINT AS item_count, own.revenue::DECIMAL(20, 2) AS item_revenue,
       own.dropped::DECIMAL(20, 2) AS dropped_revenue,
       (own.revenue - above.revenue + own.dropped)::DECIMAL(20, 2) AS multiplied_revenue
FROM zeroed AS own JOIN zeroed AS above ON above.model = own.parent
