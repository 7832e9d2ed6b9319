WITH named AS (
    SELECT file_name, source AS table_name,
           CASE WHEN monthly THEN file_name[len(source) + 2:len(source) + 8] WHEN NOT monthly THEN 'whole' END
               AS partition_key,
           (SELECT count(*) FROM landing_records WHERE file_name = file.file_name) AS record_count,
           (SELECT count(*) FROM landing_record_validation WHERE file_name = file.file_name) AS bad_records,
           if(starts_with(header_line, chr(65279)), header_line[2:], header_line) AS header,
           array_to_string(names, ',') AS expected_header
    FROM landing_files AS file
    LEFT JOIN source_columns
        ON regexp_full_match(file_name, source || if(monthly, '_[0-9]{4}-(0[1-9]|1[012]).*', '') || '\.csv', 's')
), faulted AS (
    SELECT * EXCLUDE (header, expected_header),
           CASE WHEN table_name IS NULL THEN 'bad_name'
                WHEN header IS DISTINCT FROM expected_header THEN 'bad_header'
                WHEN bad_records > 0 THEN 'bad_records' END AS fault
    FROM named
)
SELECT * EXCLUDE (fault),
       ifnull(fault, if(EXISTS (SELECT 1 FROM faulted AS other
                                WHERE other.fault IS NULL AND other.file_name > file.file_name
                                  AND other.table_name = file.table_name AND other.partition_key = file.partition_key),
                        'superseded', 'load')) AS status
FROM faulted AS file
