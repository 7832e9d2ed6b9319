SELECT model, column_name, unnest(map_keys(counts)) AS missing_value, unnest(map_values(counts))::BIGINT AS child_rows
FROM orphan_histograms
