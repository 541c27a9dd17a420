-- uses: links, raw_values
SELECT child_table, key_column, c.raw_value AS key_value, c.row_count
FROM links JOIN raw_values c ON c.table_name = child_table AND c.column_name = key_column
WHERE c.raw_value IS NOT NULL AND NOT EXISTS (
    FROM raw_values p
    WHERE p.table_name = parent_table AND p.column_name = key_column AND p.raw_value = c.raw_value)
