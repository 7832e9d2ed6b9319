SELECT file_name, source AS table_name, count(*) - count(reason) AS accepted_rows, count(reason) AS quarantined_rows,
       count(DISTINCT fields[1]) FILTER (reason IS NULL) AS distinct_ids
FROM parsed_records
GROUP BY ALL
