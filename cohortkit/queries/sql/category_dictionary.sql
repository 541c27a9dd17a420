-- uses: spelled_columns, raw_values
SELECT table_name, column_name, raw_value, coalesce(loose, '<null>') AS normalized_value, row_count
FROM spelled_columns JOIN raw_values USING (table_name, column_name)
