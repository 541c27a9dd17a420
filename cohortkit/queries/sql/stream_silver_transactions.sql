-- uses: silver_transactions
FROM silver_transactions
