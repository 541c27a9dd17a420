-- uses: period_panel
WITH moments AS (
    SELECT metric, cohort_group, avg(x) AS mean, var_samp(x) AS variance
    FROM (SELECT cohort_group, unnest(['tx_count', 'total_amount', 'active_days']) AS metric,
                 unnest([tx_count, total_amount, active_days]) AS x
          FROM period_panel WHERE period = 'pre')
    GROUP BY ALL
)
SELECT m.metric, t.mean AS treated_mean, c.mean AS control_mean,
       if(t.variance + c.variance = 0, 0, (t.mean - c.mean) / sqrt((t.variance + c.variance) / 2))
           AS smd
FROM unnest(['tx_count', 'total_amount', 'active_days']) AS m(metric)
LEFT JOIN moments t ON t.metric = m.metric AND t.cohort_group = 'treated'
LEFT JOIN moments c ON c.metric = m.metric AND c.cohort_group = 'control'
