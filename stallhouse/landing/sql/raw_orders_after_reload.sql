SELECT * EXCLUDE (file_name) FROM reloaded_orders
