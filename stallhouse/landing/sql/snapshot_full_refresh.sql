SELECT cells[1] AS seller_id, cells[2] AS seller_zip_code_prefix, cells[3] AS seller_city, cells[4] AS seller_state,
       file_name IS NOT NULL AS refreshed
FROM reloaded_rows
WHERE table_name = 'sellers'
