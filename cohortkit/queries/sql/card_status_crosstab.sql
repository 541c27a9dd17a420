-- uses: silver_cards
WITH usable AS (
    SELECT card_type AS a, status_code::VARCHAR AS b
    FROM silver_cards WHERE card_type IS NOT NULL AND status_code IS NOT NULL
), lines AS (
    SELECT DISTINCT unnest([a, 'All']) AS card_type FROM usable
), grid AS (
    SELECT card_type, unnest((SELECT list(DISTINCT b) || ['All'] FROM usable)) AS status_code
    FROM lines
)
SELECT *, (SELECT count(*) FROM usable WHERE card_type IN (a, 'All') AND status_code IN (b, 'All'))
    AS card_count
FROM grid
