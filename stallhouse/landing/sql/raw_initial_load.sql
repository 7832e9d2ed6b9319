SELECT source AS table_name, if(monthly, partition_key, 'whole') AS partition_key, count(cells) AS row_count
FROM source_columns LEFT JOIN exported_rows ON exported_rows.table_name = source
WHERE NOT monthly OR partition_key IS NOT NULL
GROUP BY 1, 2
