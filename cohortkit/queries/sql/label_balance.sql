-- uses: stratified_split
SELECT split_name, count(target) AS row_count, avg(target) AS activation_rate
FROM (VALUES ('fit'), ('holdout')) AS parts(split_name)
LEFT JOIN stratified_split USING (split_name)
GROUP BY split_name
