-- uses: column_profile
SELECT table_name, max(row_count) AS row_count, count(*)::INT AS column_count
FROM column_profile GROUP BY table_name
