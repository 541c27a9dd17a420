-- uses: model_rows, silver_transactions
SELECT r.customer_id, reference_date, population, count(transaction_id) AS tx_count,
       coalesce(sum(abs(amount)), 0)::DOUBLE AS total_amount,
       count(DISTINCT occurred_at) AS active_days,
       total_amount / greatest(count(amount), 1) AS avg_amount,
       coalesce(floor((epoch(reference_date) - epoch(max(occurred_at))) / 86400), 61)::BIGINT
           AS recency_days
FROM model_rows r
LEFT JOIN silver_transactions t ON t.customer_id = r.customer_id
    AND occurred_at >= reference_date - INTERVAL 60 DAY AND occurred_at < reference_date
GROUP BY r.customer_id, reference_date, population
