-- uses: cohort_assignment, event_periods
WITH grid AS (
    SELECT cohort_group, unnest(range(-8, 8))::INT AS week, count(*) AS customers
    FROM cohort_assignment WHERE index_date IS NOT NULL GROUP BY cohort_group
)
SELECT cohort_group, week, customers,
       count(DISTINCT customer_id) / customers AS active_share,
       count(transaction_id) / customers AS mean_tx,
       coalesce(sum(amount_volume), 0)::DOUBLE / customers AS mean_amount
FROM grid
LEFT JOIN (SELECT *, floor(days_from_index / 7)::INT AS week FROM event_periods)
    USING (cohort_group, week)
GROUP BY cohort_group, week, customers
