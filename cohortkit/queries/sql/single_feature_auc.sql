-- The rank-sum form of the area under the ROC curve.
-- uses: numeric_slots, numeric_features, training_population
WITH ranked AS (
    SELECT feature, target,
           rank() OVER (PARTITION BY feature ORDER BY round(x, 6))
               + (count(*) OVER (PARTITION BY feature, round(x, 6)) - 1) / 2 AS midrank
    FROM numeric_features JOIN training_population USING (customer_id, reference_date)
    WHERE x IS NOT NULL
)
SELECT feature, count(*) FILTER (target = 1) AS positives,
       count(*) FILTER (target = 0) AS negatives,
       (sum(midrank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM numeric_slots LEFT JOIN ranked USING (feature) GROUP BY feature
