-- uses: filled_text_features
SELECT feature, category,
       (6 + row_number() OVER (ORDER BY feature != 'city', category))::INT AS slot,
       category = fill AS is_fill, count(*) FILTER (population = 'training') AS training_rows,
       count(*) FILTER (population = 'candidate') AS candidate_rows
FROM filled_text_features GROUP BY feature, category, fill HAVING training_rows > 0
