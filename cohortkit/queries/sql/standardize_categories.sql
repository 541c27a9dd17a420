-- uses: raw_values
SELECT column_name, raw_value,
       CASE WHEN is_token THEN NULL
            WHEN column_name = 'card_type' AND spelling IN ('f', 'física') THEN 'fisica'
            WHEN column_name = 'card_type' AND spelling = 'v' THEN 'virtual'
            WHEN column_name = 'transaction_type' THEN replace(spelling, ' ', '_')
            ELSE spelling END AS clean_value,
       row_count
FROM (SELECT *, lower(trim(regexp_replace(raw_value, '[ \t-\r]+', ' ', 'g'), ' ')) AS spelling
      FROM raw_values)
WHERE raw_value IS NOT NULL
  AND column_name IN ('city', 'acquisition_channel', 'account_status', 'card_type',
                      'transaction_type', 'campaign', 'channel', 'category')
