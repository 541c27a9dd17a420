-- uses: model_rows, numeric_slots, numeric_features, text_features
WITH sorted AS (
    SELECT feature, list(round(x, 6) ORDER BY x) AS xs
    FROM numeric_features WHERE population = 'training' AND x IS NOT NULL GROUP BY feature
), edges AS (
    SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted
), binned AS (
    SELECT feature, population,
           CASE WHEN x IS NOT NULL
                THEN coalesce(len([cut FOR cut IN cuts IF cut < round(x, 6)]), 0)::VARCHAR
           END AS bin
    FROM numeric_features LEFT JOIN edges USING (feature)
    UNION ALL
    SELECT feature, population, category FROM text_features
), raw_shares AS (
    SELECT feature,
           count(*) FILTER (population = 'training')
               / (SELECT nullif(count(*), 0) FROM model_rows WHERE population = 'training') AS t,
           count(*) FILTER (population = 'candidate')
               / (SELECT nullif(count(*), 0) FROM model_rows WHERE population = 'candidate') AS c
    FROM binned GROUP BY feature, bin
), shares AS (
    SELECT feature, if(t < 0.0001, 0.0001, t) AS t, if(c < 0.0001, 0.0001, c) AS c FROM raw_shares
)
SELECT name AS feature, count(shares.feature) AS bin_count, sum((c - t) * ln(c / t)) AS psi
FROM (SELECT feature AS name FROM numeric_slots UNION ALL VALUES ('city'), ('acquisition_channel'))
LEFT JOIN shares ON shares.feature = name
GROUP BY name
