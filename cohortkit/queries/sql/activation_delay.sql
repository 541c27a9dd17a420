-- uses: physical_cards
SELECT count(x) AS value_count, count(*) FILTER (x < 0) AS negative_count, avg(x) AS mean_days,
       stddev_samp(x) AS std_days, min(x) AS min_days,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, max(x) AS max_days
FROM (SELECT delay AS x FROM physical_cards)
