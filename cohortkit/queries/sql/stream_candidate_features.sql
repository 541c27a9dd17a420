-- uses: lookback_features
SELECT * EXCLUDE (reference_date, population) FROM lookback_features WHERE population = 'candidate'
