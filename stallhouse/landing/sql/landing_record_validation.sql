SELECT record_id, file_name, reason, column_name FROM parsed_records WHERE reason <> 'unroutable'
