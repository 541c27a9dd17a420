-- uses: text_features
WITH fills AS (
    SELECT feature, category AS fill
    FROM text_features WHERE population = 'training' AND category IS NOT NULL
    GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1
)
SELECT * REPLACE (coalesce(category, fill) AS category)
FROM text_features JOIN fills USING (feature)
