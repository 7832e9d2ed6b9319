SELECT table_name, outcome, count(*) AS row_count FROM source_outcomes GROUP BY ALL
