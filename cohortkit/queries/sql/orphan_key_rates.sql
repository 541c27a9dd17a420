-- uses: links, column_profile, orphan_key_list
SELECT child_table, key_column,
       distinct_count AS child_keys,
       coalesce(keys, 0) AS orphan_keys,
       100 * orphan_keys / nullif(child_keys, 0) AS orphan_key_pct,
       row_count AS child_rows,
       (null_count + coalesce(affected, 0))::BIGINT AS unmatched_rows,
       100 * unmatched_rows / nullif(child_rows, 0) AS unmatched_row_pct
FROM links
JOIN column_profile ON table_name = child_table AND column_name = key_column
LEFT JOIN (SELECT child_table, key_column, count(*) AS keys, sum(row_count) AS affected
           FROM orphan_key_list GROUP BY ALL) USING (child_table, key_column)
