-- Each raw text that cleaning keeps.
-- uses: raw_values
SELECT DISTINCT raw_value AS text FROM raw_values WHERE NOT is_token
