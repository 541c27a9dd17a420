-- uses: column_profile, duplicate_rows, key_uniqueness, orphan_key_list, castability_audit
SELECT table_name, d.row_count, count(*)::INT AS column_count, d.duplicate_rows,
       sum(null_count)::BIGINT AS null_cells, sum(token_count)::BIGINT AS token_cells,
       k.shared_key_rows_after_dedup AS conflicting_key_rows,
       (SELECT count(*) FROM orphan_key_list WHERE child_table = table_name) AS orphan_keys,
       coalesce(sum(invalid_values), 0)::BIGINT AS invalid_values
FROM column_profile
JOIN duplicate_rows d USING (table_name)
JOIN key_uniqueness k USING (table_name)
LEFT JOIN castability_audit USING (column_name)
GROUP BY table_name, d.row_count, d.duplicate_rows, k.shared_key_rows_after_dedup
