-- uses: silver_cards, silver_marketing_interactions, pilot_contacts
SELECT 'card_type' AS subject, card_type AS clean_value, count(*) AS row_count
FROM silver_cards GROUP BY card_type
UNION ALL
SELECT 'campaign', campaign, count(*)
FROM silver_marketing_interactions WHERE campaign IS NOT NULL GROUP BY campaign
UNION ALL
SELECT 'pilot_response', responded::VARCHAR, count(*) FROM pilot_contacts GROUP BY responded
