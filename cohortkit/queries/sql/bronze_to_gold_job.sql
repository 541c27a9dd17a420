-- uses: silver_sizes, candidate_population
SELECT 'silver_' || name AS output_name, stored AS row_count, customers FROM silver_sizes
UNION ALL
SELECT unnest(['gold_parquet', 'gold_csv']), count(*), count(*) FROM candidate_population
