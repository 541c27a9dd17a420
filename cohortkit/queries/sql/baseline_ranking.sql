-- uses: lookback_features
SELECT customer_id, tx_count AS priority_score,
       row_number() OVER (ORDER BY tx_count DESC, customer_id) AS priority_rank,
       (11 - greatest(ceil(10 * (priority_rank - 1) / greatest(count(*) OVER () - 1, 1)), 1))::INT
           AS priority_decile
FROM lookback_features WHERE population = 'candidate'
