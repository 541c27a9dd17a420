-- Each distinct raw row with its key and the number of times that it comes.
SELECT 'bronze_customers' AS table_name, customer_id AS id, copies
FROM (SELECT *, count(*) AS copies FROM bronze_customers GROUP BY ALL)
UNION ALL
SELECT 'bronze_cards', card_id, copies
FROM (SELECT *, count(*) AS copies FROM bronze_cards GROUP BY ALL)
UNION ALL
SELECT 'bronze_transactions', transaction_id, copies
FROM (SELECT *, count(*) AS copies FROM bronze_transactions GROUP BY ALL)
UNION ALL
SELECT 'bronze_marketing_interactions', interaction_id, copies
FROM (SELECT *, count(*) AS copies FROM bronze_marketing_interactions GROUP BY ALL)
UNION ALL
SELECT 'bronze_merchant_catalog', merchant_code, copies
FROM (SELECT *, count(*) AS copies FROM bronze_merchant_catalog GROUP BY ALL)
