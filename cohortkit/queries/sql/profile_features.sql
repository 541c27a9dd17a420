-- uses: model_rows, accounts
SELECT customer_id, reference_date, population,
       CASE WHEN birth_date BETWEEN TIMESTAMP '1900-01-01' AND reference_date
            THEN (reference_date::DATE - birth_date) / 365.25::DOUBLE END AS age,
       floor((epoch(reference_date) - epoch(registered_at)) / 86400)::BIGINT AS tenure_days,
       city, coalesce(acquisition_channel, 'desconocido') AS acquisition_channel
FROM model_rows JOIN accounts USING (customer_id)
