-- uses: silver_cards
SELECT customer_id,
       count(*) FILTER (card_type = 'fisica') > 0 AS has_physical,
       count(*) FILTER (card_type = 'virtual') > 0 AS has_virtual,
       CASE WHEN has_physical AND has_virtual THEN 'physical_and_virtual'
            WHEN has_physical THEN 'physical_only'
            WHEN has_virtual THEN 'virtual_only'
            ELSE 'other' END AS card_group,
       min(issued_at) FILTER (card_type = 'fisica') AS first_physical_at,
       min(issued_at) FILTER (card_type = 'virtual') AS first_virtual_at
FROM silver_cards WHERE customer_id IS NOT NULL GROUP BY customer_id
