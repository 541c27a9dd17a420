-- uses: raw_columns
FROM raw_columns
WHERE column_name IN ('city', 'acquisition_channel', 'account_status', 'card_type',
                      'transaction_type', 'is_refund', 'campaign', 'channel', 'responded',
                      'category')
