-- uses: profile_features
WITH counts AS (
    SELECT population, count(customer_id) AS checked_rows,
           count(customer_id) FILTER (age IS NULL) AS age_missing,
           count(*) FILTER (age < 18) AS age_under_18, count(*) FILTER (age > 100) AS age_over_100,
           count(*) FILTER (tenure_days < 0) AS tenure_negative
    FROM unnest(['training', 'candidate']) AS p(population)
    LEFT JOIN profile_features USING (population)
    GROUP BY population
)
SELECT population, rule_name, checked_rows, violations
FROM counts UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE (population, checked_rows))))
