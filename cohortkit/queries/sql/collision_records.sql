-- uses: shared_national_ids
SELECT national_id,
       row_number() OVER (PARTITION BY national_id ORDER BY registered_at, customer_id, name,
                          birth_date, city, acquisition_channel, account_status) AS record_number,
       * EXCLUDE (national_id)
FROM (SELECT DISTINCT * FROM bronze_customers) SEMI JOIN shared_national_ids USING (national_id)
