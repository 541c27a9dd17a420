-- uses: cohort_transactions, silver_merchant_catalog
SELECT cohort_group, period,
       CASE WHEN merchant_code IS NULL THEN 'No merchant'
            WHEN is_uncatalogued_merchant THEN 'Uncatalogued'
            ELSE coalesce(listed, 'Unknown') END AS category,
       count(transaction_id) AS tx_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS total_amount
FROM cohort_transactions
LEFT JOIN (SELECT merchant_code, min(category) AS listed FROM silver_merchant_catalog GROUP BY ALL)
    USING (merchant_code)
GROUP BY ALL
