-- uses: silver_cards
SELECT *, floor((epoch(activated_at) - epoch(issued_at)) / 86400)::BIGINT AS delay
FROM silver_cards WHERE card_type = 'fisica'
