SELECT * FROM reloaded_order_items WHERE file_name IS NOT NULL
