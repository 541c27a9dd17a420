-- uses: clean_texts, standardize_categories, type_timestamps
SELECT DISTINCT id.text AS customer_id, national.text AS national_id, person.text AS name,
       birth.typed_value::DATE AS birth_date, town.clean_value AS city,
       channel.clean_value AS acquisition_channel, status.clean_value AS account_status,
       signup.typed_value AS registered_at
FROM bronze_customers b
LEFT JOIN clean_texts id ON id.text = b.customer_id
LEFT JOIN clean_texts national ON national.text = b.national_id
LEFT JOIN clean_texts person ON person.text = b.name
LEFT JOIN type_timestamps birth
    ON birth.column_name = 'birth_date' AND birth.raw_value = b.birth_date
LEFT JOIN standardize_categories town ON town.column_name = 'city' AND town.raw_value = b.city
LEFT JOIN standardize_categories channel
    ON channel.column_name = 'acquisition_channel' AND channel.raw_value = b.acquisition_channel
LEFT JOIN standardize_categories status
    ON status.column_name = 'account_status' AND status.raw_value = b.account_status
LEFT JOIN type_timestamps signup
    ON signup.column_name = 'registered_at' AND signup.raw_value = b.registered_at
