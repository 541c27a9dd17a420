-- uses: silver_customers, silver_cards, silver_transactions
-- uses: silver_marketing_interactions, silver_merchant_catalog
SELECT 'transactions' AS name, count(*) AS stored, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (is_orphan_customer) AS orphan_rows,
       count(*) FILTER (is_uncatalogued_merchant) AS uncatalogued_rows
FROM silver_transactions
UNION ALL
SELECT 'cards', count(*), count(DISTINCT customer_id), count(*) FILTER (is_orphan_customer), NULL
FROM silver_cards
UNION ALL
SELECT 'marketing_interactions', count(*), count(DISTINCT customer_id),
       count(*) FILTER (is_orphan_customer), NULL
FROM silver_marketing_interactions
UNION ALL
SELECT 'customers', count(*), count(DISTINCT customer_id), NULL, NULL FROM silver_customers
UNION ALL
SELECT 'merchant_catalog', count(*), NULL, NULL, NULL FROM silver_merchant_catalog
