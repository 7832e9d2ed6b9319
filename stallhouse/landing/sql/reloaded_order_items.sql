SELECT cells[1] AS order_id, cells[2]::INTEGER AS order_item_id, cells[3] AS product_id, cells[4] AS seller_id,
       cells[5]::TIMESTAMP AS shipping_limit_date, cells[6]::DECIMAL(10, 2) AS price,
       cells[7]::DECIMAL(10, 2) AS freight_value, file_name, partition_key AS partition_month
FROM reloaded_rows
WHERE table_name = 'order_items'
