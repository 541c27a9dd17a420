-- The columns of the five raw tables.
SELECT 'bronze_' || name AS table_name, unnest(string_split(names, ' ')) AS column_name
FROM (VALUES
    ('customers', 'customer_id national_id name birth_date city acquisition_channel'
        || ' account_status registered_at'),
    ('cards', 'card_id customer_id card_type status_code issued_at activated_at'),
    ('transactions', 'transaction_id customer_id occurred_at amount transaction_type is_refund'
        || ' merchant_code'),
    ('marketing_interactions', 'interaction_id customer_id campaign channel responded'
        || ' contacted_at'),
    ('merchant_catalog', 'merchant_code merchant_name category')
) AS tables(name, names)
