-- uses: stream_ownership_segments
SELECT customer_id, has_physical, has_virtual, card_group FROM stream_ownership_segments
