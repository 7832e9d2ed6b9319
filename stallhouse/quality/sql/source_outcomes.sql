-- Every exported row with its quarantine outcome.
WITH screened AS (
    SELECT table_name, cells, cells[:if(table_name IN ('order_items', 'payments', 'reviews'), 2, 1)] AS key,
           CASE WHEN list_count(key) < len(key) THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY table_name, cells) > 1 THEN 'copy'
                WHEN count(DISTINCT cells) OVER (PARTITION BY table_name, key) > 1 THEN 'key_conflict' END AS fault
    FROM exported_rows
), sound_ids AS (
    SELECT table_name, cells[1] AS id FROM screened WHERE fault IS NULL
), order_rows AS (
    SELECT table_name, cells, try_cast(cells[4][:10] AS DATE) AS purchase_date,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN NOT EXISTS (SELECT 1 FROM sound_ids WHERE table_name = 'customers' AND id = cells[2])
                    THEN 'no_parent'
                WHEN purchase_date IN (SELECT date_day FROM dim_date) THEN 'kept'
                ELSE 'bad_value' END AS outcome
    FROM screened
    WHERE table_name = 'orders'
), kept_orders AS (
    SELECT cells[1] AS order_id, purchase_date FROM order_rows WHERE outcome = 'kept'
)
SELECT table_name, cells, outcome FROM order_rows
UNION ALL
SELECT table_name, cells,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN len(key) = 1 THEN 'kept'
            WHEN order_id IS NULL THEN 'no_parent'
            WHEN table_name = 'order_items' AND NOT (
                     EXISTS (SELECT 1 FROM sound_ids WHERE table_name = 'products' AND id = cells[3])
                     AND EXISTS (SELECT 1 FROM sound_ids WHERE table_name = 'sellers' AND id = cells[4]))
                         THEN 'no_parent'
            WHEN table_name = 'order_items' AND cells[6] IS NULL THEN 'bad_value'
            WHEN table_name = 'payments' AND ifnull(starts_with(cells[5], '-'), true) THEN 'bad_value'
            WHEN table_name = 'reviews' AND (cells[3] IS NULL OR try_cast(cells[6] AS TIMESTAMP) < purchase_date)
                THEN 'bad_value'
            ELSE 'kept' END
FROM screened LEFT JOIN kept_orders ON order_id = cells[if(table_name = 'reviews', 2, 1)]
WHERE table_name <> 'orders'
