-- Every value of the five raw tables in long form, nulls included.
SELECT 'bronze_customers' AS table_name, column_name, raw_value
FROM bronze_customers UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bronze_cards', column_name, raw_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_cards)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bronze_transactions', column_name, raw_value
FROM bronze_transactions UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bronze_marketing_interactions', column_name, raw_value
FROM bronze_marketing_interactions UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bronze_merchant_catalog', column_name, raw_value
FROM bronze_merchant_catalog UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
