-- The four foreign keys.
FROM (VALUES ('bronze_cards', 'customer_id', 'bronze_customers'),
             ('bronze_transactions', 'customer_id', 'bronze_customers'),
             ('bronze_marketing_interactions', 'customer_id', 'bronze_customers'),
             ('bronze_transactions', 'merchant_code', 'bronze_merchant_catalog'))
    AS t(child_table, key_column, parent_table)
