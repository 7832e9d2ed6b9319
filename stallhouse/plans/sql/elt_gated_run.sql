WITH landed_order_rows AS (
    SELECT nullif(COLUMNS('_id$|status'), ''), COLUMNS('_(timestamp|at|date)$')
    FROM raw_orders SEMI JOIN purchase_months USING (order_id)
), landed_items AS (
    SELECT * REPLACE (nullif(product_id, '') AS product_id, nullif(seller_id, '') AS seller_id)
    FROM raw_order_items SEMI JOIN purchase_months USING (order_id)
), landed_payments AS (
    SELECT * FROM raw_payments SEMI JOIN purchase_months USING (order_id)
), landed_reviews AS (
    SELECT * REPLACE (nullif(review_id, '') AS review_id) FROM raw_reviews SEMI JOIN purchase_months USING (order_id)
), landed_customers AS (
    SELECT nullif(COLUMNS(*), '') FROM raw_customers
), landed_products AS (
    SELECT * REPLACE (nullif(product_id, '') AS product_id, nullif(product_category_name, '') AS product_category_name)
    FROM raw_products
), landed_translation AS (
    SELECT nullif(COLUMNS(*), '') FROM raw_category_translation
), layers AS (
    WITH raw_orders AS (FROM landed_order_rows), raw_order_items AS (FROM landed_items),
         raw_payments AS (FROM landed_payments), raw_reviews AS (FROM landed_reviews),
         raw_customers AS (FROM landed_customers), raw_sellers AS (FROM first_sellers),
         raw_products AS (FROM landed_products), raw_category_translation AS (FROM landed_translation),
         built AS ({warehouse_build}),
         checked AS (
             SELECT model, count(*) AS run, count(*) FILTER (status = 'fail') AS failed, sum(failures) AS failures
             FROM ({quality_gate}) GROUP BY ALL)
    SELECT layer, sum(row_count), sum(run), sum(failed), sum(failures)
    FROM built JOIN checked USING (model) GROUP BY ALL
    UNION ALL
    SELECT 'export', sum(row_count), 0, 0, 0 FROM built
    WHERE layer = 'analytics' AND model <> 'partner_order_performance'
), ungated(stage, row_count, checks_run, checks_failed, failures) AS (
    SELECT 'load', sum(row_count), 0, 0, 0 FROM raw_initial_load UNION ALL SELECT * FROM layers
), gated AS (
    SELECT *, sum(failures) OVER (ORDER BY list_position(['load', 'staging', 'marts', 'analytics', 'export'], stage))
                  > failures AS skipped
    FROM ungated
)
SELECT stage, CASE WHEN skipped THEN 'skipped' WHEN failures > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(skipped, NULL, COLUMNS('^(row_count|checks_.*|failures)$'))::BIGINT
FROM gated
