-- uses: clean_texts, customer_ids, standardize_categories
-- uses: type_timestamps, type_amounts, type_booleans
SELECT DISTINCT id.text AS transaction_id, payer.text AS customer_id,
       moment.typed_value AS occurred_at, money.typed_value AS amount,
       kind.clean_value AS transaction_type, refund.typed_value AS is_refund,
       shop.text AS merchant_code,
       coalesce(payer.is_orphan, false) AS is_orphan_customer,
       shop.text IS NOT NULL
           AND NOT EXISTS (FROM bronze_merchant_catalog m WHERE m.merchant_code = shop.text)
           AS is_uncatalogued_merchant
FROM bronze_transactions b
LEFT JOIN clean_texts id ON id.text = b.transaction_id
LEFT JOIN customer_ids payer ON payer.text = b.customer_id
LEFT JOIN type_timestamps moment
    ON moment.column_name = 'occurred_at' AND moment.raw_value = b.occurred_at
LEFT JOIN type_amounts money ON money.raw_value = b.amount
LEFT JOIN standardize_categories kind
    ON kind.column_name = 'transaction_type' AND kind.raw_value = b.transaction_type
LEFT JOIN type_booleans refund
    ON refund.column_name = 'is_refund' AND refund.raw_value = b.is_refund
LEFT JOIN clean_texts shop ON shop.text = b.merchant_code
