-- uses: physical_cards
SELECT customer_id, issued_at AS reference_date,
       (count(*) FILTER (delay BETWEEN 0 AND 30) > 0)::INT AS target
FROM physical_cards WHERE customer_id IS NOT NULL AND issued_at IS NOT NULL GROUP BY ALL
