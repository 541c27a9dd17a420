-- uses: accounts
SELECT customer_id, 'treated' AS cohort_group, first_physical_at AS index_date
FROM accounts WHERE card_group = 'physical_and_virtual'
UNION ALL
SELECT customer_id, 'control', TIMESTAMP '2026-05-01'
FROM accounts WHERE card_group = 'virtual_only'
