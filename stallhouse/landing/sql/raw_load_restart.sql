SELECT cells[1] AS order_id, cells[2]::INTEGER AS payment_sequential, cells[3] AS payment_type,
       cells[4]::INTEGER AS payment_installments, cells[5]::DECIMAL(10, 2) AS payment_value,
       partition_key AS partition_month
FROM reloaded_rows
WHERE table_name = 'payments'
