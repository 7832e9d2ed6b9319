WITH both_sides AS (
    SELECT table_name, partition_key, cells, true AS is_old FROM exported_rows
    UNION ALL SELECT table_name, partition_key, cells, false FROM resent_rows
), keyed AS (
    SELECT table_name, partition_key, cells[:if(table_name = 'orders', 1, 2)] AS key,
           list(cells ORDER BY cells) FILTER (is_old) AS old, list(cells ORDER BY cells) FILTER (NOT is_old) AS new
    FROM both_sides
    GROUP BY ALL
), compared AS (
    SELECT *, list_count(key) = len(key) AS whole_key FROM keyed
)
SELECT table_name, partition_key, ifnull(sum(len(old)), 0)::BIGINT AS old_rows,
       ifnull(sum(len(new)), 0)::BIGINT AS new_rows,
       count(*) FILTER (whole_key AND old IS NULL) AS keys_added,
       count(*) FILTER (whole_key AND new IS NULL) AS keys_removed,
       count(*) FILTER (whole_key AND old IS NOT NULL AND new IS NOT NULL AND old IS DISTINCT FROM new) AS keys_changed,
       count(*) FILTER (whole_key AND old IS NOT DISTINCT FROM new) AS keys_unchanged
FROM resent_files LEFT JOIN compared USING (table_name, partition_key)
WHERE partition_key <> 'whole'
GROUP BY ALL
