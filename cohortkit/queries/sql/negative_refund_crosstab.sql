-- uses: silver_transactions
WITH usable AS (
    SELECT coalesce(amount < 0, false)::VARCHAR AS a, is_refund::VARCHAR AS b
    FROM silver_transactions WHERE is_refund IS NOT NULL
), lines AS (
    SELECT DISTINCT unnest([a, 'All']) AS is_negative FROM usable
), grid AS (
    SELECT is_negative, unnest((SELECT list(DISTINCT b) || ['All'] FROM usable)) AS is_refund
    FROM lines
)
SELECT *, (SELECT count(*) FROM usable WHERE is_negative IN (a, 'All') AND is_refund IN (b, 'All'))
    AS row_count
FROM grid
