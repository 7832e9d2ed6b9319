WITH every_row(source, cells) AS (
    SELECT 'orders', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_orders
    UNION ALL SELECT 'order_items', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_order_items
    UNION ALL SELECT 'payments', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_payments
    UNION ALL SELECT 'reviews', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_reviews
    UNION ALL SELECT 'customers', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_customers
    UNION ALL SELECT 'sellers', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_sellers
    UNION ALL SELECT 'products', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_products
    UNION ALL SELECT 'category_translation', [unpack(COLUMNS(*)::VARCHAR)] FROM raw_category_translation
), frequencies AS (
    SELECT source, place, cell, count(*) AS n
    FROM (SELECT source, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM every_row)
    GROUP BY ALL
), described AS (
    SELECT source, generate_subscripts(names, 1) AS place, unnest(names) AS column_name, unnest(types) AS kind
    FROM source_columns
), ordered AS (
    SELECT *, if(kind = 'TIMESTAMP', cell[:19], cell) AS shown,
           (if(kind IN ('VARCHAR', 'TIMESTAMP'), 0, try_cast(cell AS DECIMAL(20, 2))), cell) AS own_order
    FROM described LEFT JOIN frequencies USING (source, place)
)
SELECT source AS table_name, column_name, ifnull(sum(n), 0)::BIGINT AS row_count,
       ifnull(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       count(cell) FILTER (n > 1) AS repeated_values, ifnull(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       any_value(shown ORDER BY own_order) AS min_value, any_value(shown ORDER BY own_order DESC) AS max_value
FROM ordered
GROUP BY source, column_name
