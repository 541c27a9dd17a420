-- uses: cohort_assignment, event_periods
SELECT customer_id, period, cohort_group, count(transaction_id) AS tx_count,
       coalesce(sum(amount_volume), 0)::DOUBLE AS total_amount,
       count(DISTINCT occurred_at) AS active_days
FROM (SELECT *, unnest(['pre', 'post']) AS period FROM cohort_assignment)
LEFT JOIN event_periods USING (customer_id, cohort_group, period)
GROUP BY ALL
