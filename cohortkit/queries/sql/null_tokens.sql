-- uses: raw_values
SELECT table_name, column_name, folded AS token, sum(row_count)::BIGINT AS row_count
FROM raw_values WHERE is_token GROUP BY ALL
