SELECT * FROM (
    SELECT model, column_name, unnest(map_keys(counts)) AS key_value, unnest(map_values(counts))::BIGINT AS occurrences
    FROM key_histograms
)
WHERE occurrences > 1
