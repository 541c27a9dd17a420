-- uses: training_population, candidate_population
SELECT customer_id, reference_date, 'training' AS population FROM training_population
UNION ALL
SELECT customer_id, reference_date, 'candidate' FROM candidate_population
