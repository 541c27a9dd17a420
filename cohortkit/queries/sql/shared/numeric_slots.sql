SELECT unnest(['tx_count', 'total_amount', 'active_days', 'avg_amount', 'recency_days', 'age',
               'tenure_days']) AS feature,
       unnest(range(7))::INT AS slot
