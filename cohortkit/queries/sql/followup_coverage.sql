-- uses: physical_cards, silver_transactions
WITH feed AS (SELECT max(occurred_at) AS last_at FROM silver_transactions)
SELECT (FROM feed) AS last_transaction_at, count(x) AS value_count,
       count(*) FILTER (x < 60) AS under_60_days, avg(x) AS mean_days, stddev_samp(x) AS std_days,
       min(x) AS min_days, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_days
FROM (SELECT floor((epoch((FROM feed)) - epoch(issued_at)) / 86400)::BIGINT AS x
      FROM physical_cards)
