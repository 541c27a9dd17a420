-- uses: numeric_slots, numeric_features
SELECT population, feature, count(x) AS value_count, count(customer_id) - count(x) AS missing_count,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM (SELECT feature, unnest(['training', 'candidate']) AS population FROM numeric_slots)
LEFT JOIN numeric_features USING (population, feature)
GROUP BY ALL
