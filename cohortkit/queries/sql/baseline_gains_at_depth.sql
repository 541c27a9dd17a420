-- uses: baseline_holdout
SELECT depth_pct, count(target) AS selected_rows, count(*) FILTER (target = 1) AS activations,
       avg(target) AS activation_rate,
       avg(target) / (SELECT nullif(avg(target), 0) FROM baseline_holdout) AS lift,
       sum(target) / (SELECT nullif(sum(target), 0) FROM baseline_holdout) AS captured_share
FROM unnest([10, 20, 30, 40, 50]) AS depths(depth_pct)
LEFT JOIN baseline_holdout ON from_top <= ceil(n * depth_pct / 100)
GROUP BY depth_pct
