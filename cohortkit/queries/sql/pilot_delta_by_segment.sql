-- uses: member_changes
SELECT dimension, segment, cohort_group, count(*) AS customers, avg(tx) AS tx_delta,
       avg(amount) AS amount_delta, avg(days) AS active_days_delta
FROM member_changes UNPIVOT (segment FOR dimension IN (city, acquisition_channel))
GROUP BY ALL
