-- Every row of the eight exports as a list of text cells, with the month or snapshot that it lands in.
WITH every_row(table_name, order_id, cells) AS (
    SELECT 'orders', order_id, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_orders
    UNION ALL SELECT 'order_items', order_id, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_order_items
    UNION ALL SELECT 'payments', order_id, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_payments
    UNION ALL SELECT 'reviews', order_id, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_reviews
    UNION ALL SELECT 'customers', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_customers
    UNION ALL SELECT 'sellers', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_sellers
    UNION ALL SELECT 'products', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_products
    UNION ALL SELECT 'category_translation', NULL, [unpack(COLUMNS(*)::VARCHAR)] FROM raw_category_translation
)
SELECT table_name, if(monthly, partition_month, 'whole') AS partition_key, [nullif(cell, '') FOR cell IN cells] AS cells
FROM every_row JOIN source_columns ON source = table_name LEFT JOIN purchase_months USING (order_id)
