-- uses: cohort_assignment, silver_transactions
SELECT *, floor((epoch(occurred_at) - epoch(index_date)) / 86400)::BIGINT AS days_from_index,
       if(days_from_index < 0, 'pre', 'post') AS period
FROM cohort_assignment JOIN silver_transactions USING (customer_id)
WHERE days_from_index BETWEEN -60 AND 59
