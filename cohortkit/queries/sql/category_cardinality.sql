-- uses: spelled_columns, raw_values
SELECT table_name, column_name, count(raw_value) AS raw_distinct,
       count(DISTINCT loose) AS normalized_distinct
FROM spelled_columns LEFT JOIN raw_values USING (table_name, column_name) GROUP BY ALL
