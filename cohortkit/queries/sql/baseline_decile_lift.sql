-- uses: baseline_holdout
SELECT greatest(ceil(10 * (from_bottom - 1) / greatest(n - 1, 1)), 1)::INT AS decile,
       count(*) AS row_count, sum(target)::BIGINT AS activations, avg(target) AS activation_rate,
       avg(target) / (SELECT nullif(avg(target), 0) FROM baseline_holdout) AS lift
FROM baseline_holdout GROUP BY decile
