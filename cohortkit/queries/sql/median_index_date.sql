-- uses: physical_cards, ownership_segments
SELECT count(issued_at) AS card_count, median(issued_at) AS median_issued_at
FROM physical_cards JOIN ownership_segments USING (customer_id)
WHERE card_group = 'physical_and_virtual'
