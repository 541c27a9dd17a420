-- uses: period_panel
SELECT cohort_group, period, count(*) AS customers,
       avg(tx_count) AS mean_tx, median(tx_count) AS median_tx,
       avg(total_amount) AS mean_amount, median(total_amount) AS median_amount,
       avg(active_days) AS mean_active_days, median(active_days) AS median_active_days
FROM period_panel GROUP BY ALL
