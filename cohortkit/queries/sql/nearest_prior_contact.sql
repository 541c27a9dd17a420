-- uses: pilot_contacts, physical_cards
SELECT i.customer_id, issued_at, max(contacted_at) AS last_contact_at,
       floor((epoch(issued_at) - epoch(last_contact_at)) / 86400)::BIGINT AS days_before_issue
FROM (SELECT customer_id, min(issued_at) AS issued_at FROM physical_cards GROUP BY customer_id) i
LEFT JOIN pilot_contacts c ON c.customer_id = i.customer_id AND contacted_at <= issued_at
WHERE i.customer_id IS NOT NULL AND issued_at IS NOT NULL
GROUP BY i.customer_id, issued_at
