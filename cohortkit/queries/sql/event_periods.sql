-- uses: cohort_transactions
SELECT transaction_id, customer_id, cohort_group, occurred_at, days_from_index, period,
       abs(amount) AS amount_volume
FROM cohort_transactions
