SELECT cells[1] AS order_id, cells[2] AS customer_id, cells[3] AS order_status,
       cells[4]::TIMESTAMP AS order_purchase_timestamp, cells[5]::TIMESTAMP AS order_approved_at,
       cells[6]::TIMESTAMP AS order_delivered_carrier_date, cells[7]::TIMESTAMP AS order_delivered_customer_date,
       cells[8]::TIMESTAMP AS order_estimated_delivery_date, file_name, partition_key AS partition_month
FROM reloaded_rows
WHERE table_name = 'orders'
