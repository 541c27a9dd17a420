-- uses: silver_cards
SELECT row_number() OVER (ORDER BY issued_at, card_id, customer_id, card_type, status_code)::INT
           AS row_rank,
       card_id, customer_id, card_type, status_code, issued_at
FROM silver_cards WHERE activated_at IS NULL QUALIFY row_rank <= 10
