-- uses: stream_monthly_coverage
SELECT year_month, tx_count, customers FROM stream_monthly_coverage WHERE year_month LIKE '2026-%'
