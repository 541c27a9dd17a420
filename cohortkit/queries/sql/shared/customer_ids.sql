-- Each raw text that cleaning keeps, and whether the master lacks it as a customer id.
-- uses: clean_texts
SELECT text, NOT EXISTS (FROM bronze_customers WHERE customer_id = text) AS is_orphan
FROM clean_texts
