-- uses: training_population
WITH counted AS (
    SELECT *, count(*) OVER () AS n, ceil(n / 5) AS held,
           floor(held * sum(target) OVER () / n + 0.5) AS held_positives,
           row_number() OVER (
               PARTITION BY target ORDER BY md5('42|' || customer_id), customer_id, reference_date)
               AS draw
    FROM training_population
)
SELECT customer_id, reference_date, target,
       if(draw <= if(target = 1, held_positives, held - held_positives), 'holdout', 'fit')
           AS split_name
FROM counted
