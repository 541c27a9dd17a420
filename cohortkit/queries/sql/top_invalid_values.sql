-- uses: conversions
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, raw_value)::INT
           AS value_rank,
       raw_value, row_count
FROM conversions WHERE NOT is_plain QUALIFY value_rank <= 10
