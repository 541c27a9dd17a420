-- uses: table_overview, silver_sizes
SELECT table_name, row_count AS bronze_rows, stored AS silver_rows,
       row_count - stored AS rows_removed, orphan_rows, uncatalogued_rows
FROM table_overview JOIN silver_sizes ON table_name = 'bronze_' || name
