-- uses: numeric_slots, numeric_features
WITH filled AS (
    SELECT feature, x, coalesce(median(x) OVER (PARTITION BY feature), 0) AS fill,
           coalesce(x, fill) AS y
    FROM numeric_features WHERE population = 'training'
)
SELECT feature, slot, coalesce(max(fill), 0) AS fill_value, count(y) - count(x) AS filled_rows,
       coalesce(avg(y), 0) AS center, if(min(y) < max(y), stddev_pop(y), 1) AS scale
FROM numeric_slots LEFT JOIN filled USING (feature)
GROUP BY feature, slot
