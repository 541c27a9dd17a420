-- uses: raw_columns, raw_values
WITH totals AS (
    SELECT table_name, column_name,
           coalesce(sum(row_count), 0)::BIGINT AS n,
           coalesce(sum(row_count) FILTER (raw_value IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(row_count) FILTER (loose IN ('', 'nan', 'null', 'none', 'n/a')), 0)::BIGINT
               AS token_count,
           count(raw_value) AS distinct_count
    FROM raw_columns LEFT JOIN raw_values USING (table_name, column_name)
    GROUP BY table_name, column_name
)
SELECT table_name, column_name, if(column_name = 'status_code', 'int', 'string') AS data_type,
       n AS row_count, null_count, token_count, 100 * null_count / nullif(n, 0) AS null_pct,
       distinct_count
FROM totals
