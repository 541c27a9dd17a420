-- uses: pilot_contacts, physical_cards
SELECT 'pilot_contacts' AS subject, customer_id, contacted_at AS moment FROM pilot_contacts
UNION ALL
SELECT 'physical_issues', customer_id, issued_at FROM physical_cards
UNION ALL
SELECT 'physical_activations', customer_id, activated_at FROM physical_cards
