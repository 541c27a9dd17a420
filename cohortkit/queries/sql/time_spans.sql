-- uses: milestones, silver_transactions
SELECT name AS subject, count(e.subject) AS row_count, count(moment) AS dated_rows,
       count(DISTINCT customer_id) AS customers, min(moment) AS first_at, max(moment) AS last_at
FROM unnest(['pilot_contacts', 'physical_issues', 'physical_activations', 'transactions'])
    AS t(name)
LEFT JOIN (FROM milestones
           UNION ALL
           SELECT 'transactions', customer_id, occurred_at FROM silver_transactions) e
    ON e.subject = name
GROUP BY name
