SELECT table_name, partition_key, count(cells) AS row_count, resent_files.file_name,
       count(DISTINCT cells[1]) AS distinct_ids
FROM raw_initial_load
FULL JOIN resent_files USING (table_name, partition_key)
LEFT JOIN reloaded_rows USING (table_name, partition_key)
GROUP BY ALL
