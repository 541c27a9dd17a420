-- uses: stratified_split, lookback_features
SELECT target, count(*) OVER () AS n,
       row_number() OVER (ORDER BY tx_count, customer_id, reference_date) AS from_bottom,
       row_number() OVER (ORDER BY tx_count DESC, customer_id, reference_date) AS from_top
FROM stratified_split JOIN lookback_features USING (customer_id, reference_date)
WHERE split_name = 'holdout'
