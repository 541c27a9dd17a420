-- uses: accounts
SELECT customer_id, TIMESTAMP '2026-05-01' AS reference_date
FROM accounts
WHERE card_group = 'virtual_only'
  AND registered_at <= reference_date AND first_virtual_at <= reference_date
