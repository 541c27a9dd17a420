-- Each known card holder with the one master record that describes them.
-- uses: stream_ownership_segments, silver_customers
FROM stream_ownership_segments JOIN silver_customers USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY registered_at, birth_date, city, acquisition_channel) = 1
