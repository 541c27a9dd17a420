-- uses: milestones
SELECT subject, strftime(moment, '%Y-%m') AS year_month, count(*) AS row_count
FROM milestones WHERE moment IS NOT NULL GROUP BY ALL
