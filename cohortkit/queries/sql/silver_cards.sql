-- uses: clean_texts, customer_ids, standardize_categories, type_timestamps
SELECT DISTINCT id.text AS card_id, holder.text AS customer_id, kind.clean_value AS card_type,
       b.status_code, issue.typed_value AS issued_at, activation.typed_value AS activated_at,
       coalesce(holder.is_orphan, false) AS is_orphan_customer
FROM bronze_cards b
LEFT JOIN clean_texts id ON id.text = b.card_id
LEFT JOIN customer_ids holder ON holder.text = b.customer_id
LEFT JOIN standardize_categories kind
    ON kind.column_name = 'card_type' AND kind.raw_value = b.card_type
LEFT JOIN type_timestamps issue ON issue.column_name = 'issued_at' AND issue.raw_value = b.issued_at
LEFT JOIN type_timestamps activation
    ON activation.column_name = 'activated_at' AND activation.raw_value = b.activated_at
