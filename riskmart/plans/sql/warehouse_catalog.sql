SELECT table_name, column_name, ordinal_position::INT AS column_no,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       row_count
FROM information_schema.columns JOIN table_sizes USING (table_name)
