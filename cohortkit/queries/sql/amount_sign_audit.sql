-- uses: silver_transactions
SELECT transaction_type, count(transaction_id) AS tx_count,
       min(amount) AS min_amount, max(amount) AS max_amount,
       count(*) FILTER (amount < 0) AS negative_amounts, count(*) FILTER (is_refund) AS refunds,
       negative_amounts / nullif(tx_count, 0) AS negative_share,
       refunds / nullif(tx_count, 0) AS refund_share
FROM silver_transactions WHERE transaction_type IS NOT NULL GROUP BY transaction_type
