WITH stored AS (
    SELECT table_name, partition_key, cells[if(table_name = 'reviews', 2, 1)] AS order_id
    FROM reloaded_rows WHERE partition_key <> 'whole'
), dated AS (
    SELECT order_id, strftime(max(order_purchase_timestamp), '%Y-%m') AS order_month
    FROM reloaded_orders WHERE order_id IS NOT NULL GROUP BY order_id
), listed AS (
    SELECT unnest(['orders', 'order_items', 'payments', 'reviews']) AS table_name, partition_key, recorded
    FROM (SELECT partition_key, list(table_name) AS recorded FROM raw_month_reload WHERE partition_key <> 'whole' GROUP BY ALL)
), of_rows AS (
    SELECT table_name, partition_key, count(*) AS found, count(*) FILTER (order_month IS NULL) AS orphans,
           count(*) FILTER (order_month <> partition_key) AS misfiled
    FROM stored LEFT JOIN dated USING (order_id) GROUP BY ALL
), of_orders AS (
    SELECT table_name, partition_key, count(*) AS expected, count(*) - count(covered) AS uncovered
    FROM listed JOIN dated ON order_month = partition_key
    LEFT JOIN (SELECT DISTINCT table_name, order_id, true AS covered FROM stored) USING (table_name, order_id)
    GROUP BY ALL
)
SELECT table_name, partition_key,
       CASE WHEN NOT list_contains(recorded, table_name) THEN 'missing' WHEN found > 0 THEN 'loaded' ELSE 'empty' END AS status,
       ifnull(found, 0) AS row_count, ifnull(orphans, 0) AS orphan_rows, ifnull(misfiled, 0) AS misfiled_rows,
       ifnull(expected, 0) AS expected_orders, ifnull(uncovered, 0) AS uncovered_orders
FROM listed LEFT JOIN of_rows USING (table_name, partition_key) LEFT JOIN of_orders USING (table_name, partition_key)
