-- uses: member_changes
SELECT cohort_group, count(*) AS customers, avg(tx) AS tx_delta, avg(amount) AS amount_delta,
       avg(days) AS active_days_delta
FROM member_changes GROUP BY cohort_group
