-- uses: silver_marketing_interactions
FROM silver_marketing_interactions WHERE campaign = 'piloto tarjeta fisica q2'
