-- What the raw tables hold after the re-sent files have replaced their months and snapshots.
SELECT * FROM resent_rows
UNION ALL BY NAME
SELECT * FROM exported_rows ANTI JOIN resent_files USING (table_name, partition_key) WHERE partition_key IS NOT NULL
