-- uses: silver_transactions
SELECT coalesce(strftime(occurred_at, '%Y-%m'), 'undated') AS year_month, count(*) AS row_count,
       count(transaction_id) AS tx_count, count(*) FILTER (amount IS NULL) AS missing_amounts,
       count(DISTINCT customer_id) AS customers
FROM silver_transactions GROUP BY ALL
