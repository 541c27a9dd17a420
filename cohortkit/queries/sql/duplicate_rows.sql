-- uses: table_overview, row_versions
SELECT table_name, row_count, row_count - count(copies) AS duplicate_rows
FROM table_overview LEFT JOIN row_versions USING (table_name) GROUP BY table_name, row_count
