SELECT source AS table_name, count(cells) AS source_rows, count(partition_key) AS written_rows,
       source_rows - written_rows AS unmatched_rows, count(DISTINCT partition_key) AS partition_count,
       if(unmatched_rows = 0, 'OK', 'MISMATCH') AS status
FROM source_columns LEFT JOIN exported_rows ON exported_rows.table_name = source
WHERE monthly
GROUP BY source
