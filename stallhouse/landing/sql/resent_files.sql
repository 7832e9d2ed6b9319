SELECT file_name, table_name, partition_key FROM landing_file_selection WHERE status = 'load'
