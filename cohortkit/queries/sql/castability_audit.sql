-- uses: raw_columns, conversions
SELECT column_name,
       coalesce(sum(row_count), 0)::BIGINT AS filled_values,
       coalesce(sum(row_count) FILTER (NOT is_plain), 0)::BIGINT AS invalid_values,
       coalesce(sum(row_count) FILTER (is_lost), 0)::BIGINT AS lost_values
FROM raw_columns LEFT JOIN conversions USING (column_name)
WHERE column_name IN ('birth_date', 'amount') OR ends_with(column_name, '_at')
GROUP BY column_name
