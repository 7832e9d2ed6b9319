-- The columns of each source in file order, as the tables themselves describe them.
SELECT table_name[5:] AS source, list(column_name ORDER BY ordinal_position) AS names,
       list(data_type ORDER BY ordinal_position) AS types,
       source IN ('orders', 'order_items', 'payments', 'reviews') AS monthly
FROM information_schema.columns
WHERE starts_with(table_name, 'raw_')
GROUP BY table_name
