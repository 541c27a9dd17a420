-- Each cohort member's segments, earlier activity and change from the first period to the second.
-- uses: period_panel, accounts
SELECT customer_id, cohort_group, coalesce(city, 'desconocido') AS city,
       coalesce(acquisition_channel, 'desconocido') AS acquisition_channel,
       least(pre.tx_count, 5)::INT AS activity_band, post.tx_count - pre.tx_count AS tx,
       post.total_amount - pre.total_amount AS amount, post.active_days - pre.active_days AS days
FROM period_panel pre
JOIN period_panel post USING (customer_id, cohort_group)
JOIN accounts USING (customer_id)
WHERE pre.period = 'pre' AND post.period = 'post'
