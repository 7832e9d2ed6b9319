SELECT table_name, partition_key, cells, file_name FROM parsed_records JOIN resent_files USING (file_name)
