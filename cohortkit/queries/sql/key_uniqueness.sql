-- uses: row_versions
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       count(id) AS distinct_keys,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS shared_key_rows,
       coalesce(sum(versions) FILTER (versions > 1), 0)::BIGINT AS shared_key_rows_after_dedup
FROM (VALUES ('bronze_customers', 'customer_id'), ('bronze_cards', 'card_id'),
             ('bronze_transactions', 'transaction_id'),
             ('bronze_marketing_interactions', 'interaction_id'),
             ('bronze_merchant_catalog', 'merchant_code')) AS keys(table_name, key_column)
LEFT JOIN (SELECT table_name, id, sum(copies) AS n, count(*) AS versions
           FROM row_versions GROUP BY ALL) USING (table_name)
GROUP BY table_name, key_column
