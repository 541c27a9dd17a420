-- uses: pilot_contacts, physical_cards
SELECT count(a) AS campaign_customers, count(h) AS physical_customers,
       count(*) FILTER (a = h) AS in_both, count(a) FILTER (h IS NULL) AS campaign_only,
       count(h) FILTER (a IS NULL) AS physical_only
FROM (SELECT DISTINCT customer_id AS a FROM pilot_contacts)
FULL JOIN (SELECT DISTINCT customer_id AS h FROM physical_cards) ON a = h
