-- uses: silver_transactions
SELECT count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99,
       quantile_cont(x, 0.995) AS p995, max(x) AS max_value
FROM (SELECT amount::DOUBLE AS x FROM silver_transactions)
