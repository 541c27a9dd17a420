-- uses: silver_cards, silver_transactions
SELECT column_name, group_value, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing) AS filled_count, 100 * missing_count / row_count AS missing_pct
FROM (SELECT 'activated_at' AS column_name, card_type AS group_value,
             activated_at IS NULL AS missing
      FROM silver_cards
      UNION ALL
      SELECT 'merchant_code', transaction_type, merchant_code IS NULL FROM silver_transactions)
WHERE group_value IS NOT NULL
GROUP BY column_name, group_value
