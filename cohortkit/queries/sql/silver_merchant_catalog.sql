-- uses: clean_texts, standardize_categories
SELECT DISTINCT code.text AS merchant_code, trade.text AS merchant_name,
       kind.clean_value AS category
FROM bronze_merchant_catalog b
LEFT JOIN clean_texts code ON code.text = b.merchant_code
LEFT JOIN clean_texts trade ON trade.text = b.merchant_name
LEFT JOIN standardize_categories kind
    ON kind.column_name = 'category' AND kind.raw_value = b.category
