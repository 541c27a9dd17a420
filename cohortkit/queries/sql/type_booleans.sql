-- uses: raw_values
SELECT column_name, raw_value,
       CASE WHEN folded IN ('true', '1', 's', 'si', 'sí') THEN true
            WHEN folded IN ('false', '0', 'n', 'no') THEN false END AS typed_value,
       row_count
FROM raw_values WHERE raw_value IS NOT NULL AND column_name IN ('is_refund', 'responded')
