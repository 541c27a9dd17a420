-- uses: silver_customers, ownership_segments
SELECT count(m.customer_id) AS master_customers, count(h.customer_id) AS card_holders,
       master_customers - card_holders AS count_difference,
       count(m.customer_id) FILTER (h.customer_id IS NULL) AS customers_without_card,
       count(h.customer_id) FILTER (m.customer_id IS NULL) AS holders_not_in_master
FROM (SELECT DISTINCT customer_id FROM silver_customers) m
FULL JOIN ownership_segments h ON h.customer_id = m.customer_id
