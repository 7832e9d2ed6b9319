-- Every archived record with its source, its fields and what is wrong with it.
WITH cut AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),') AS pieces
    FROM landing_records LEFT JOIN source_columns ON starts_with(file_name, source)
), unquoted AS (
    SELECT *, [nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '') FOR piece IN pieces]
        AS fields,
           ifnull(array_to_string(pieces, ''), '') = record_text || ',' AS well_quoted
    FROM cut
), tested AS (
    SELECT *, [names[i] FOR i IN range(1, len(names) + 1) IF NOT CASE types[i]
                   WHEN 'VARCHAR' THEN true
                   WHEN 'INTEGER' THEN regexp_full_match(fields[i], '-?[0-9]+(\.0)?')
                       AND (fields[i] IS NULL OR try_cast(fields[i] AS INTEGER) IS NOT NULL)
                   WHEN 'TIMESTAMP' THEN regexp_full_match(fields[i], '.{19}(\.[0-9]{1,6})?')
                       AND ifnull(strftime(try_cast(fields[i] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '') = fields[i][:19]
                   ELSE regexp_full_match(fields[i], '-?[0-9]{1,8}(\.[0-9][0-9]?)?') END] AS invalid
    FROM unquoted
)
SELECT record_id, file_name, source, fields,
       CASE WHEN source IS NULL THEN 'unroutable'
            WHEN NOT well_quoted THEN 'quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN len(invalid) > 0 THEN 'bad_value' END AS reason,
       if(reason = 'bad_value', invalid[1], NULL) AS column_name,
       [CASE types[i] WHEN 'VARCHAR' THEN fields[i]
                      WHEN 'INTEGER' THEN try_cast(fields[i] AS INTEGER)::VARCHAR
                      WHEN 'TIMESTAMP' THEN try_cast(fields[i] AS TIMESTAMP)::VARCHAR
                      ELSE try_cast(fields[i] AS DECIMAL(10, 2))::VARCHAR END
        FOR i IN range(1, len(names) + 1)] AS cells
FROM tested
