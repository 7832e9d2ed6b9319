SELECT * FROM reloaded_orders WHERE file_name IS NOT NULL
