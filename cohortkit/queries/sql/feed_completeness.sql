-- uses: silver_transactions, stream_monthly_coverage
WITH calendar AS (
    SELECT strftime(unnest(generate_series(
        date_trunc('month', min(occurred_at)), max(occurred_at), INTERVAL 1 MONTH)), '%Y-%m')
        AS year_month
    FROM silver_transactions
), months AS (
    SELECT year_month, coalesce(customers, 0) AS customers
    FROM calendar LEFT JOIN stream_monthly_coverage USING (year_month)
)
SELECT *, customers / nullif(earlier_peak, 0) AS share_of_peak,
       coalesce(share_of_peak < 0.5, false) AS is_thin
FROM (SELECT *, (SELECT max(customers) FROM months e WHERE e.year_month < m.year_month)
                AS earlier_peak
      FROM months m)
